WITH facts AS (
    SELECT municipio_id, list_sort(list(exercicio)) AS years
    FROM (SELECT municipio_id, exercicio FROM fato_despesa UNION SELECT municipio_id, exercicio FROM fato_receita)
    GROUP BY ALL
), revenue AS (
    SELECT municipio_id, list_sort(list(DISTINCT exercicio)) AS years FROM revenue_rows GROUP BY ALL
), expenses AS (
    SELECT municipio_id, list_sort(list(DISTINCT exercicio)) AS years FROM fato_despesa GROUP BY ALL
)
SELECT municipio_id, coalesce(facts.years, []) AS anos_fatos,
       coalesce(revenue.years, expenses.years, []) AS anos_painel,
       CASE WHEN revenue.years IS NOT NULL THEN 'receita' WHEN expenses.years IS NOT NULL THEN 'despesa' END AS fonte,
       anos_painel[-1] AS ano_padrao
FROM municipios
LEFT JOIN facts USING (municipio_id)
LEFT JOIN revenue USING (municipio_id)
LEFT JOIN expenses USING (municipio_id)
