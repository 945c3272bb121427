SELECT municipio_id, exercicio AS ano, orgao, unidade,
       sum(valor_empenhado)::DECIMAL(28, 2) AS empenhado,
       sum(valor_liquidado)::DECIMAL(28, 2) AS liquidado,
       sum(valor_pago)::DECIMAL(28, 2) AS pago,
       row_number() OVER (
           PARTITION BY municipio_id, exercicio ORDER BY sum(valor_pago) DESC, orgao, unidade
       )::INTEGER AS posicao
FROM fato_despesa
GROUP BY municipio_id, exercicio, orgao, unidade
