SELECT municipio_id, exercicio AS ano, coalesce(codigo, '') AS codigo, coalesce(especificacao, '') AS especificacao,
       coalesce(subitem, '') AS subitem, coalesce(texts[1], '') AS previsao, coalesce(texts[2], '') AS arrecadacao,
       coalesce(texts[3], '') AS para_mais, coalesce(texts[4], '') AS para_menos
FROM (
    SELECT *, list_transform([previsao, arrecadacao, para_mais, para_menos], lambda value:
        CASE WHEN value < 0 THEN '-' ELSE '' END || replace(format('{:,}', trunc(abs(value))::BIGINT), ',', '.')
        || ',' || right(value::DECIMAL(28, 2)::VARCHAR, 2)
    ) AS texts
    FROM revenue_rows
)
