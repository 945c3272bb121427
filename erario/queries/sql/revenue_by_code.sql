SELECT municipio_id, exercicio AS ano, code AS codigo, max(label) AS especificacao,
       sum(previsao)::DECIMAL(28, 2) AS previsao,
       sum(arrecadacao)::DECIMAL(28, 2) AS arrecadacao,
       row_number() OVER (
           PARTITION BY municipio_id, exercicio ORDER BY sum(arrecadacao) DESC, code
       )::INTEGER AS posicao
FROM trimmed_revenue
GROUP BY municipio_id, exercicio, code
HAVING code <> '' AND max(label) <> ''
