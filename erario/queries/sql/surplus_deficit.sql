SELECT municipio_id, ano, pago, arrecadado, previsto, (arrecadado - pago)::DECIMAL(28, 2) AS resultado,
       -gap AS diff_arrecadado_previsto, gap AS diff_previsto_arrecadado
FROM execution_global JOIN revenue_gap USING (municipio_id, ano)
