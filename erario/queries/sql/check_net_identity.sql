SELECT tabela, municipio_id, exercicio, entidade, unidade, a5 AS liquido,
       (a1 - a2 + a3 - a4)::DECIMAL(28, 2) AS esperado, (liquido - esperado)::DECIMAL(28, 2) AS diferenca
FROM expense_rows
WHERE diferenca <> 0
