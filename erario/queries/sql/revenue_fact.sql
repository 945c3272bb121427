SELECT municipio_id, exercicio, especificacao,
       coalesce(sum(previsao), 0)::DECIMAL(28, 2) AS previsao,
       coalesce(sum(arrecadacao), 0)::DECIMAL(28, 2) AS arrecadacao
FROM revenue_rows
GROUP BY ALL
