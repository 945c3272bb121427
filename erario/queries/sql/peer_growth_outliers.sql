WITH growth AS (
    SELECT municipio_id, later.ano, funcao, (later.pago - earlier.pago) / earlier.pago AS crescimento,
           median(crescimento) OVER (PARTITION BY later.ano, funcao) AS mediana
    FROM execution_by_function AS later JOIN execution_by_function AS earlier USING (municipio_id, funcao)
    WHERE later.ano = earlier.ano + 1 AND later.pago > 0 AND earlier.pago > 0
), spreads AS (
    SELECT ano, funcao, median(abs(crescimento - mediana)) AS spread
    FROM growth
    GROUP BY ALL
    HAVING count(*) >= 3 AND spread > 0
)
SELECT growth.*, 0.6745 * (crescimento - mediana) / spread AS escore
FROM growth JOIN spreads USING (ano, funcao)
WHERE abs(escore) > 3.5
