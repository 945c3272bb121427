WITH candidates AS (
    SELECT *, regexp_extract(lower(path), '^(?:despesas_)?(empenhadas|liquidadas|pagas)/', 1) AS stage,
           unnest(range(2018, 2026))::INTEGER AS ano
    FROM landed_files
    WHERE path LIKE '%.csv'
)
SELECT municipio_id, side, stage, ano, last(file_id ORDER BY path, file_id) AS file_id, max(path) AS path,
       count(*) AS candidatos
FROM candidates
WHERE stage <> '' AND contains(string_split(path, '/')[-1], ano::VARCHAR)
GROUP BY ALL
