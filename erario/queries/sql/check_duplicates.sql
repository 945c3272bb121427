SELECT *, count(*) AS qtd FROM fingerprint_rows GROUP BY ALL HAVING qtd > 1
