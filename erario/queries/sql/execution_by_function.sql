SELECT municipio_id, exercicio AS ano, funcao,
       sum(valor_empenhado)::DECIMAL(28, 2) AS empenhado,
       sum(valor_liquidado)::DECIMAL(28, 2) AS liquidado,
       sum(valor_pago)::DECIMAL(28, 2) AS pago,
       CASE WHEN sum(sum(valor_pago)) OVER (PARTITION BY municipio_id, exercicio) > 0
            THEN sum(valor_pago) / sum(sum(valor_pago)) OVER (PARTITION BY municipio_id, exercicio)
            ELSE 0 END AS pago_share,
       row_number() OVER (
           PARTITION BY municipio_id, exercicio ORDER BY sum(valor_pago) DESC, funcao
       )::INTEGER AS posicao
FROM fato_despesa
GROUP BY municipio_id, exercicio, funcao
