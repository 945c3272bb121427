WITH changed AS (
    SELECT municipio_id, exercicio FROM expense_rows WHERE dt_extracao >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
)
SELECT * EXCLUDE (valor_empenhado_bruto), 'rebuilt' AS origem
FROM expense_fact SEMI JOIN changed USING (municipio_id, exercicio)
UNION ALL
SELECT municipio_id, exercicio, entidade,
       coalesce(sum(valor_empenhado), 0)::DECIMAL(28, 2) AS valor_empenhado,
       coalesce(sum(valor_liquidado), 0)::DECIMAL(28, 2) AS valor_liquidado,
       coalesce(sum(valor_pago), 0)::DECIMAL(28, 2) AS valor_pago,
       'kept' AS origem
FROM fato_despesa ANTI JOIN changed USING (municipio_id, exercicio)
GROUP BY ALL
