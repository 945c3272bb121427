SELECT municipio_id, exercicio AS ano,
       coalesce(sum(previsao), 0)::DECIMAL(28, 2) AS previsto,
       coalesce(sum(arrecadacao), 0)::DECIMAL(28, 2) AS arrecadado
FROM fato_receita
GROUP BY ALL
