SELECT '2021-2019' AS seletor, * FROM fato_despesa WHERE exercicio BETWEEN 2019 AND 2021
UNION ALL SELECT '2018,2020,2031', * FROM fato_despesa WHERE exercicio IN (2018, 2020, 2031)
UNION ALL SELECT '2024', * FROM fato_despesa WHERE exercicio = 2024
