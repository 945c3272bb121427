-- The revenue fact with its three labels trimmed, null as empty.
SELECT *,
       regexp_replace(coalesce(codigo, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS code,
       regexp_replace(coalesce(especificacao, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS label,
       regexp_replace(coalesce(subitem, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS deduction
FROM fato_receita
