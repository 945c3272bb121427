WITH names AS (
    SELECT municipio_id, entidade FROM stg_despesas_empenhadas
    UNION ALL SELECT municipio_id, entidade FROM stg_despesas_liquidadas
    UNION ALL SELECT municipio_id, entidade FROM stg_despesas_pagas
)
SELECT municipio_id, entidade,
       strip_accents(lower(regexp_replace(entidade, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))) AS dobrado,
       regexp_replace(dobrado, '[^\pL0-9]', '_', 'g') AS chave,
       trim(regexp_replace(dobrado, '[^a-z0-9]+', '_', 'g'), '_') AS chave_curta,
       count(*) AS linhas
FROM names
WHERE entidade IS NOT NULL
GROUP BY municipio_id, entidade
