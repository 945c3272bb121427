SELECT *
FROM fato_despesa
WHERE coalesce(valor_pago, 0) > coalesce(valor_liquidado, 0)
   OR coalesce(valor_liquidado, 0) > coalesce(valor_empenhado, 0)
