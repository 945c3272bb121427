SELECT municipio_id, ano, coalesce(previsto, 0) AS previsto, coalesce(arrecadado, 0) AS arrecadado,
       coalesce(previsto - arrecadado, 0)::DECIMAL(28, 2) AS gap
FROM spine LEFT JOIN revenue_totals USING (municipio_id, ano)
