WITH lines AS (
    SELECT municipio_id, exercicio AS ano, entidade, funcao, orgao, unidade, sum(valor_pago)::DECIMAL(28, 2) AS pago
    FROM fato_despesa
    GROUP BY ALL
    HAVING pago > 0
), ranges AS (
    SELECT *, sum(pago) OVER one_year AS whole, unnest(range(5, 100, 10)) AS mark, sum(pago) OVER (
        one_year ORDER BY entidade NULLS FIRST, funcao NULLS FIRST, orgao NULLS FIRST, unidade NULLS FIRST
    ) AS reach
    FROM lines
    WINDOW one_year AS (PARTITION BY municipio_id, ano)
)
SELECT * EXCLUDE (whole, mark, reach), count(*)::INTEGER AS pontos
FROM ranges
WHERE 100 * (reach - pago) < mark * whole AND mark * whole <= 100 * reach
GROUP BY ALL
