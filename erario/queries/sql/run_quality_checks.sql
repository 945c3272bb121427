WITH findings (municipio_id, regra) AS (
    SELECT municipio_id, 'R1' FROM check_stage_order
    UNION ALL SELECT municipio_id, 'R2' FROM check_negatives
    UNION ALL SELECT municipio_id, 'R3' FROM check_duplicates
    UNION ALL SELECT municipio_id, 'R4' FROM check_fact_vs_staging
    UNION ALL SELECT municipio_id, 'R5' FROM check_year_coverage
    UNION ALL SELECT municipio_id, 'R6' FROM check_yoy
    UNION ALL SELECT municipio_id, 'R7' FROM check_total_rows
)
SELECT municipio_id, regra, count(*) AS qtd_registros, regra IN ('R1', 'R4') AS blocking
FROM findings
GROUP BY ALL
