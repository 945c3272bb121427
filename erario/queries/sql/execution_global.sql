SELECT municipio_id, ano,
       coalesce(empenhado, 0) AS empenhado, coalesce(liquidado, 0) AS liquidado, coalesce(pago, 0) AS pago
FROM spine LEFT JOIN expense_totals USING (municipio_id, ano)
