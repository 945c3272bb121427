SELECT municipio_id, ano,
       row_number() OVER (
           PARTITION BY municipio_id, ano ORDER BY arrecadado DESC, previsto DESC, codigo, tipo
       )::INTEGER AS posicao,
       codigo, tipo, previsto, arrecadado
FROM (
    SELECT *, especificacao AS tipo, coalesce(previsao, 0) AS previsto, coalesce(arrecadacao, 0) AS arrecadado
    FROM revenue_by_category
)
QUALIFY posicao <= 15
