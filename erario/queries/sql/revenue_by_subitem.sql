SELECT municipio_id, exercicio AS ano, code AS codigo, label AS especificacao_pai, deduction AS subitem, categoria,
       sum(previsao)::DECIMAL(28, 2) AS previsao,
       sum(arrecadacao)::DECIMAL(28, 2) AS arrecadacao,
       sum(para_mais)::DECIMAL(28, 2) AS para_mais,
       sum(para_menos)::DECIMAL(28, 2) AS para_menos
FROM (
    SELECT *, max(label) FILTER (deduction = '' AND label <> '' AND code IS NOT NULL)
                  OVER (PARTITION BY municipio_id, exercicio, code) AS categoria
    FROM revenue_rows
)
WHERE deduction <> ''
GROUP BY ALL
