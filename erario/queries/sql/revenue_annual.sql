SELECT municipio_id, exercicio AS ano,
       sum(previsao)::DECIMAL(28, 2) AS previsao_total,
       sum(arrecadacao)::DECIMAL(28, 2) AS arrecadacao_total,
       sum(para_mais)::DECIMAL(28, 2) AS para_mais_total,
       sum(para_menos)::DECIMAL(28, 2) AS para_menos_total
FROM revenue_rows
GROUP BY ALL
