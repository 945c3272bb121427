SELECT * FROM stg_receitas WHERE 'TOTAL' IN (upper(codigo), upper(especificacao))
