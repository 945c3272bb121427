WITH entities AS (
    SELECT is_new, municipio_id, exercicio AS ano, entidade AS chave, ['empenhado', 'liquidado', 'pago'] AS medidas,
           [sum(valor_empenhado), sum(valor_liquidado), sum(valor_pago)] AS valores
    FROM (SELECT false AS is_new, * FROM fato_despesa UNION ALL SELECT true, * FROM restated_expenses)
    GROUP BY is_new, municipio_id, ano, chave
), codes AS (
    SELECT is_new, municipio_id, exercicio AS ano,
           regexp_replace(codigo, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS chave,
           ['previsao', 'arrecadacao'] AS medidas, [sum(previsao), sum(arrecadacao)] AS valores
    FROM (SELECT false AS is_new, * FROM fato_receita UNION ALL SELECT true, * FROM restated_revenue)
    GROUP BY is_new, municipio_id, ano, chave
    HAVING chave <> '' AND bool_or(regexp_matches(especificacao, '[^\s\v\x85\pZ]'))
), figures AS (
    SELECT is_new, kpi, municipio_id, ano, chave, unnest(medidas) AS medida, unnest(valores)::DECIMAL(28, 2) AS valor
    FROM (
        SELECT 'execucao_por_entidade_anual' AS kpi, * FROM entities
        UNION ALL SELECT 'receita_por_codigo_anual', * FROM codes
    )
)
SELECT kpi, municipio_id, ano, chave, medida,
       CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(is_new) THEN 'added' ELSE 'removed' END AS mudanca,
       max(valor) FILTER (NOT is_new) AS anterior, max(valor) FILTER (is_new) AS atual,
       (coalesce(atual, 0) - coalesce(anterior, 0))::DECIMAL(28, 2) AS diferenca
FROM figures
GROUP BY kpi, municipio_id, ano, chave, medida
HAVING count(*) = 1 OR anterior IS DISTINCT FROM atual
