WITH kept (pedido, municipio_id, exercicio, rotulo, amount) AS (
    SELECT 1, municipio_id, exercicio, entidade, valor_pago
    FROM fato_despesa WHERE exercicio IN (2023, 2024) AND contains(entidade, 'd''Água')
    UNION ALL
    SELECT 2, municipio_id, exercicio, entidade, valor_empenhado
    FROM fato_despesa WHERE exercicio = 2024 AND contains(entidade, '"Casa da Memória"')
    UNION ALL
    SELECT 3, municipio_id, exercicio, especificacao, arrecadacao
    FROM fato_receita WHERE exercicio IN (2018, 2025)
    UNION ALL
    SELECT 4, municipio_id, exercicio, entidade, valor_pago
    FROM fato_despesa WHERE exercicio = 2024 AND contains(entidade, '%'' OR 1=1 --')
)
SELECT pedido, municipio_id, exercicio, rotulo, count(*) AS linhas, sum(amount)::DECIMAL(28, 2) AS valor
FROM kept
GROUP BY ALL
