SELECT file_id, municipio_id, path,
       row_number() OVER (PARTITION BY municipio_id ORDER BY path, file_id)::INTEGER AS ordem,
       coalesce(octet_length(content), 0) AS size_bytes
FROM landed_files
WHERE side = 'RAW' AND path LIKE '%.csv'
  AND (path LIKE 'empenhadas/%' OR path LIKE 'pagas/%' OR regexp_full_match(path, '[^/]*/[^/]*liquidadas[^/]*'))
  AND NOT list_has_any(string_split(lower(path), '/'), ['backup', '_html_debug'])
