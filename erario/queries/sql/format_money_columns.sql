SELECT municipio_id, ano, entidade, texts[1] AS empenhado, texts[2] AS liquidado, texts[3] AS pago
FROM (
    SELECT *, list_transform([round(coalesce(x, 0) * 0.001, 2) FOR x IN [empenhado, liquidado, pago]], lambda value:
        CASE WHEN value < 0 THEN '-' ELSE '' END || replace(format('{:,}', trunc(abs(value))::BIGINT), ',', '.')
        || ',' || right(value::DECIMAL(28, 2)::VARCHAR, 2) || ' R$ mil'
    ) AS texts
    FROM execution_by_entity
)
