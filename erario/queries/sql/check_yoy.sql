WITH series (tabela, municipio_id, exercicio, valor) AS (
    SELECT 'fato_despesa_empenhado', municipio_id, exercicio, sum(valor_empenhado) FROM fato_despesa GROUP BY ALL
    UNION ALL
    SELECT 'fato_despesa_liquidado', municipio_id, exercicio, sum(valor_liquidado) FROM fato_despesa GROUP BY ALL
    UNION ALL
    SELECT 'fato_despesa_pago', municipio_id, exercicio, sum(valor_pago) FROM fato_despesa GROUP BY ALL
    UNION ALL
    SELECT 'fato_receita_previsao', municipio_id, exercicio, sum(previsao) FROM fato_receita GROUP BY ALL
    UNION ALL
    SELECT 'fato_receita_arrecadacao', municipio_id, exercicio, sum(arrecadacao) FROM fato_receita GROUP BY ALL
), pairs AS (
    SELECT *, lag(valor) OVER (PARTITION BY tabela, municipio_id ORDER BY exercicio) AS earlier FROM series
)
SELECT tabela, municipio_id, exercicio, abs((valor - earlier) / earlier) AS yoy_abs,
       valor::DECIMAL(28, 2) AS valor, earlier::DECIMAL(28, 2) AS valor_ano_anterior
FROM pairs
WHERE earlier <> 0 AND 10 * abs(valor - earlier) >= 3 * abs(earlier)
