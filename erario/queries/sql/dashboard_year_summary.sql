WITH totals AS (
    SELECT municipio_id, ano, empenhado, liquidado, pago,
           coalesce(previsao_total, 0) AS previsto, coalesce(arrecadacao_total, 0) AS arrecadado,
           (arrecadado - previsto)::DECIMAL(28, 2) AS delta
    FROM execution_global LEFT JOIN revenue_annual USING (municipio_id, ano)
)
SELECT *, list_transform(
    [round(amount * 0.000001, 2) FOR amount IN [empenhado, liquidado, pago, previsto, arrecadado, delta]],
    lambda value:
        CASE WHEN value < 0 THEN '-' ELSE '' END || replace(format('{:,}', trunc(abs(value))::BIGINT), ',', '.')
        || ',' || right(value::DECIMAL(28, 2)::VARCHAR, 2) || ' R$ mi'
) AS textos
FROM totals
