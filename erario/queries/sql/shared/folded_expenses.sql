-- The expense fact with each entity's folded name, null as empty.
SELECT *, strip_accents(lower(
    regexp_replace(coalesce(entidade, ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
)) AS dobrada
FROM fato_despesa
