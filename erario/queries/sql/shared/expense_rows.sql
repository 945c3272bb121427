-- Expense detail rows, unreadable amounts as zero. A stage's measure is null on the rows of the other stages.
SELECT *,
       strip_accents(lower(
           regexp_replace(coalesce(entidade, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
       )) AS dobrada,
       CASE WHEN tabela = 'stg_despesas_empenhadas' THEN a5 END AS empenhado,
       CASE WHEN tabela = 'stg_despesas_empenhadas' THEN a1 END AS bruto,
       CASE WHEN tabela = 'stg_despesas_liquidadas' THEN a1 + a3 END AS liquidado,
       CASE WHEN tabela = 'stg_despesas_pagas' THEN a1 + a3 END AS pago
FROM (
    SELECT tabela, municipio_id, exercicio, label1 AS entidade, label2 AS funcao, label3 AS orgao, label4 AS unidade,
           coalesce(a1, 0) AS a1, coalesce(a2, 0) AS a2, coalesce(a3, 0) AS a3, coalesce(a4, 0) AS a4,
           coalesce(a5, 0) AS a5, dt_extracao
    FROM staged_rows
    WHERE tabela <> 'stg_receitas'
)
