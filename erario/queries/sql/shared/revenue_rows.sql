-- Revenue detail rows, unreadable amounts as null, with the padded code and the labels without outer spaces.
SELECT municipio_id, exercicio, label1 AS codigo, label2 AS especificacao, label3 AS subitem,
       a1 AS previsao, a2 AS arrecadacao, a3 AS para_mais, a4 AS para_menos,
       CASE WHEN length(label1) = 1 THEN '0' || label1 ELSE label1 END AS code,
       trim(coalesce(label2, ''), ' ') AS label, trim(coalesce(label3, ''), ' ') AS deduction, dt_extracao
FROM staged_rows
WHERE tabela = 'stg_receitas'
