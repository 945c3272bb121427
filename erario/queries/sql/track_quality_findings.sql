WITH sightings AS (
    SELECT municipio_id, regra, achado, min(run) AS first_run, max(run) AS last_run
    FROM (SELECT *, 1 AS run FROM finding_identities UNION ALL SELECT *, 2 FROM finding_identities_after_backfill)
    GROUP BY ALL
)
SELECT municipio_id, regra,
       count(*) FILTER (last_run = 1) AS resolvidas,
       count(*) FILTER (first_run < last_run) AS persistentes,
       count(*) FILTER (first_run = 2) AS novas,
       regra IN ('R1', 'R4') AND novas > 0 AS regressao
FROM sightings
GROUP BY municipio_id, regra
