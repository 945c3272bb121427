SELECT municipio_id, exercicio AS ano,
       sum(valor_empenhado)::DECIMAL(28, 2) AS empenhado,
       sum(valor_liquidado)::DECIMAL(28, 2) AS liquidado,
       sum(valor_pago)::DECIMAL(28, 2) AS pago
FROM fato_despesa
GROUP BY ALL
