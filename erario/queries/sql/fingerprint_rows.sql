WITH staged (tabela, municipio_id, cells) AS (
    SELECT 'stg_despesas_empenhadas', municipio_id, [*COLUMNS(* EXCLUDE (municipio_id, dt_extracao))]
    FROM stg_despesas_empenhadas
    UNION ALL
    SELECT 'stg_despesas_liquidadas', municipio_id, [*COLUMNS(* EXCLUDE (municipio_id, dt_extracao))]
    FROM stg_despesas_liquidadas
    UNION ALL
    SELECT 'stg_despesas_pagas', municipio_id, [*COLUMNS(* EXCLUDE (municipio_id, dt_extracao))]
    FROM stg_despesas_pagas
    UNION ALL
    SELECT 'stg_receitas', municipio_id, [*COLUMNS(* EXCLUDE (municipio_id, dt_extracao))]
    FROM stg_receitas
)
SELECT tabela, municipio_id, md5(array_to_string([coalesce(cell, '') FOR cell IN cells], '||')) AS id_linha_hash
FROM staged
