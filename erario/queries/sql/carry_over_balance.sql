WITH RECURSIVE years AS (
    SELECT municipio_id, dobrada AS entidade, exercicio,
           greatest(sum(CASE WHEN pago IS NULL THEN empenhado ELSE a2 - a1 END), 0)::DECIMAL(28, 2) AS inscrito,
           sum(CASE WHEN pago IS NULL THEN 0 ELSE a3 - a4 END)::DECIMAL(28, 2) AS baixado,
           row_number() OVER (PARTITION BY municipio_id, dobrada ORDER BY exercicio) AS step
    FROM expense_rows
    WHERE liquidado IS NULL
    GROUP BY municipio_id, dobrada, exercicio
), balances AS (
    SELECT *, 0::DECIMAL(28, 2) AS saldo_inicial, (inscrito + greatest(0, -baixado))::DECIMAL(28, 2) AS saldo_final
    FROM years
    WHERE step = 1
    UNION ALL
    SELECT years.*, saldo_final, years.inscrito + greatest(0, saldo_final - years.baixado)
    FROM balances JOIN years USING (municipio_id, entidade)
    WHERE years.step = balances.step + 1
)
SELECT municipio_id, entidade, exercicio, saldo_inicial, inscrito, baixado, saldo_final,
       greatest(0, baixado - saldo_inicial)::DECIMAL(28, 2) AS sem_cobertura
FROM balances
