WITH sums AS (
    SELECT municipio_id, exercicio AS ano, funcao, regiao, populacao,
           (coalesce(sum(valor_pago), 0) * 100)::HUGEINT AS cents
    FROM fato_despesa JOIN municipios USING (municipio_id)
    WHERE funcao IS NOT NULL AND regiao IS NOT NULL AND populacao > 0
    GROUP BY ALL
), rates AS (
    SELECT * EXCLUDE (populacao, cents),
           ((sign(cents) * ((2 * abs(cents) + populacao) // (2 * populacao)))::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2)
               AS per_capita
    FROM sums
)
SELECT *, count(*) OVER peers AS pares, median(per_capita::DOUBLE) OVER peers AS mediana,
       rank() OVER (peers ORDER BY per_capita DESC)::INTEGER AS posicao
FROM rates
WINDOW peers AS (PARTITION BY regiao, ano, funcao)
