SELECT municipio_id, exercicio, entidade,
       coalesce(sum(empenhado), 0)::DECIMAL(28, 2) AS valor_empenhado,
       coalesce(sum(bruto), 0)::DECIMAL(28, 2) AS valor_empenhado_bruto,
       coalesce(sum(liquidado), 0)::DECIMAL(28, 2) AS valor_liquidado,
       coalesce(sum(pago), 0)::DECIMAL(28, 2) AS valor_pago
FROM expense_rows
GROUP BY ALL
