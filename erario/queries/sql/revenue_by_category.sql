SELECT municipio_id, exercicio AS ano, code AS codigo, label AS especificacao,
       sum(previsao)::DECIMAL(28, 2) AS previsao,
       sum(arrecadacao)::DECIMAL(28, 2) AS arrecadacao,
       sum(para_mais)::DECIMAL(28, 2) AS para_mais,
       sum(para_menos)::DECIMAL(28, 2) AS para_menos
FROM revenue_rows
WHERE deduction = '' AND label <> ''
GROUP BY ALL
