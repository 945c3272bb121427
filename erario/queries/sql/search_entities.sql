SELECT exercicio AS ano,
       row_number() OVER (
           PARTITION BY exercicio ORDER BY coalesce(sum(valor_pago), 0) DESC, municipio_id, entidade
       )::INTEGER AS posicao,
       municipio_id, entidade,
       coalesce(sum(valor_pago), 0)::DECIMAL(28, 2) AS pago
FROM fato_despesa
WHERE regexp_matches(entidade, 'saúde|ensino', 'i')
GROUP BY municipio_id, exercicio, entidade
QUALIFY posicao <= 15
