-- The expense fact with the years 2022 to 2025 rebuilt from staging.
SELECT * FROM fato_despesa WHERE exercicio NOT BETWEEN 2022 AND 2025
UNION ALL
SELECT municipio_id, exercicio, entidade, funcao, orgao, unidade,
       coalesce(sum(empenhado), 0), coalesce(sum(liquidado), 0), coalesce(sum(pago), 0)
FROM expense_rows WHERE exercicio BETWEEN 2022 AND 2025 GROUP BY ALL
