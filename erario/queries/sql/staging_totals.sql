SELECT *
FROM (
    SELECT municipio_id, exercicio, sum(empenhado)::DECIMAL(28, 2) AS empenhado,
           sum(liquidado)::DECIMAL(28, 2) AS liquidado, sum(pago)::DECIMAL(28, 2) AS pago
    FROM expense_rows
    GROUP BY ALL
) FULL JOIN (
    SELECT municipio_id, exercicio, coalesce(sum(previsao), 0)::DECIMAL(28, 2) AS previsao,
           coalesce(sum(arrecadacao), 0)::DECIMAL(28, 2) AS arrecadacao
    FROM revenue_rows
    GROUP BY ALL
) USING (municipio_id, exercicio)
