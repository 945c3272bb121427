-- The revenue fact with the years 2022 to 2025 rebuilt from staging.
SELECT * FROM fato_receita WHERE exercicio NOT BETWEEN 2022 AND 2025
UNION ALL
SELECT municipio_id, exercicio, codigo, especificacao, subitem, coalesce(sum(previsao), 0), coalesce(sum(arrecadacao), 0)
FROM revenue_rows WHERE exercicio BETWEEN 2022 AND 2025 GROUP BY ALL
