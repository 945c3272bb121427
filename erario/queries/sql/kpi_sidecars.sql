SELECT municipio_id, ano, count(*) AS row_count, ['ano', 'entidade', 'empenhado', 'liquidado', 'pago'] AS cols,
       list(struct_pack(ano, entidade, empenhado, liquidado, pago) ORDER BY posicao)[:5] AS sample_rows
FROM execution_by_entity
GROUP BY municipio_id, ano
