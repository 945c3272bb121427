SELECT municipio_id, ano, coalesce(empenhado, 0) / 1e6 AS empenhado, coalesce(liquidado, 0) / 1e6 AS liquidado,
       coalesce(pago, 0) / 1e6 AS pago, 'R$ mi' AS rotulo
FROM expense_totals
