SELECT municipio_id, exercicio AS ano,
       row_number() OVER (
           PARTITION BY municipio_id, exercicio ORDER BY coalesce(sum(valor_pago), 0) DESC, entidade
       )::INTEGER AS posicao,
       entidade,
       coalesce(sum(valor_pago), 0)::DECIMAL(28, 2) AS pago
FROM fato_despesa
GROUP BY municipio_id, exercicio, entidade
QUALIFY posicao <= 15
