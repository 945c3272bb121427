-- The distinct findings of all seven rules, each known by its columns other than amounts, ratios and counts.
SELECT municipio_id, 'R1' AS regra, [exercicio::VARCHAR, entidade, funcao, orgao, unidade] AS achado
FROM check_stage_order
UNION SELECT municipio_id, 'R2', [tabela, exercicio::VARCHAR, entidade, especificacao, campo] FROM check_negatives
UNION SELECT municipio_id, 'R3', [tabela, id_linha_hash] FROM check_duplicates
UNION SELECT municipio_id, 'R4', [exercicio::VARCHAR] FROM check_fact_vs_staging
UNION SELECT municipio_id, 'R5', [tabela, ano_ausente::VARCHAR] FROM check_year_coverage
UNION SELECT municipio_id, 'R6', [tabela, exercicio::VARCHAR] FROM check_yoy
UNION SELECT municipio_id, 'R7', [
    exercicio, codigo, especificacao, subitem, previsao, arrecadacao, para_mais, para_menos,
    epoch_us(dt_extracao)::VARCHAR
] FROM check_total_rows
