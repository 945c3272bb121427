SELECT municipio_id, count(*)::INTEGER AS anos, max(ano) + 1 AS ano_projetado, regr_slope(pago, ano) AS inclinacao,
       avg(pago) + inclinacao * (ano_projetado - avg(ano)) AS projecao,
       CASE WHEN min(pago) < max(pago) THEN regr_r2(pago, ano) END AS r2
FROM expense_totals
WHERE pago IS NOT NULL
GROUP BY municipio_id
HAVING anos >= 3
