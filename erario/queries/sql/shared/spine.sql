-- Every listed municipality with every reporting year.
SELECT municipio_id, CAST(unnest(range(2018, 2026)) AS INTEGER) AS ano FROM municipios
