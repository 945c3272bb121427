-- The detail rows of all four staging tables, with their amounts a1 to a5 in table order; null where unreadable.
WITH texts (tabela, municipio_id, year_cell, label1, label2, label3, label4, a1, a2, a3, a4, a5, dt_extracao) AS (
    SELECT 'stg_despesas_empenhadas', municipio_id, exercicio, entidade, funcao, orgao, unidade,
           empenhado, estornado, reversao, NULL, liquido, dt_extracao
    FROM stg_despesas_empenhadas
    UNION ALL SELECT 'stg_despesas_liquidadas', * FROM stg_despesas_liquidadas
    UNION ALL SELECT 'stg_despesas_pagas', * FROM stg_despesas_pagas
    UNION ALL
    SELECT 'stg_receitas', municipio_id, exercicio, codigo, especificacao, subitem, NULL,
           previsao, arrecadacao, para_mais, para_menos, NULL, dt_extracao
    FROM stg_receitas
), details AS (
    SELECT *, regexp_extract(year_cell, '[0-9]{4}') AS digits, list_transform([a1, a2, a3, a4, a5], lambda text: {
        sign: CASE WHEN text LIKE '(%)' THEN -1 ELSE 1 END,
        body: regexp_replace(CASE WHEN text LIKE '(%)' THEN text[2:-2] ELSE text END, '[^0-9,.()-]', '', 'g')
    }) AS cells
    FROM texts
    WHERE NOT regexp_full_match(coalesce(label1, ''), '(?i)[\s\v\x85\pZ]*total[\s\v\x85\pZ]*') AND NOT CASE tabela
        WHEN 'stg_receitas' THEN regexp_full_match(coalesce(label2, ''), '(?i)[\s\v\x85\pZ]*total[\s\v\x85\pZ]*')
        ELSE year_cell ILIKE '%total%'
    END
), numbers AS (
    SELECT *, list_transform(cells, lambda cell: CAST(cell.sign * TRY_CAST(regexp_extract(
        CASE WHEN cell.body LIKE '%,%' THEN replace(replace(cell.body, '.', ''), ',', '.') ELSE cell.body END,
        '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$'
    ) AS DECIMAL(18, 2)) AS DECIMAL(28, 2))) AS a
    FROM details
    WHERE digits <> ''
)
SELECT tabela, municipio_id, TRY_CAST(digits AS INTEGER) AS exercicio, label1, label2, label3, label4,
       a[1] AS a1, a[2] AS a2, a[3] AS a3, a[4] AS a4, a[5] AS a5, dt_extracao
FROM numbers
