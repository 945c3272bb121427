WITH stale AS (
    SELECT 'fato_despesa' AS tabela, municipio_id, exercicio
    FROM check_fact_vs_staging WHERE greatest(diff_emp, diff_liq, diff_pag) >= 1
    UNION ALL
    SELECT 'fato_receita', municipio_id, exercicio FROM check_fact_vs_staging WHERE greatest(diff_prev, diff_arr) >= 1
), rebuilt AS (
    SELECT 'fato_despesa' AS tabela, municipio_id, exercicio,
           count(DISTINCT [entidade, funcao, orgao, unidade]) AS linhas,
           coalesce(sum(empenhado), 0) AS empenhado, coalesce(sum(liquidado), 0) AS liquidado,
           coalesce(sum(pago), 0) AS pago, NULL AS previsao, NULL AS arrecadacao
    FROM expense_rows GROUP BY ALL
    UNION ALL
    SELECT 'fato_receita', municipio_id, exercicio, count(DISTINCT [codigo, especificacao, subitem]),
           NULL, NULL, NULL, coalesce(sum(previsao), 0), coalesce(sum(arrecadacao), 0)
    FROM revenue_rows GROUP BY municipio_id, exercicio
), given AS (
    SELECT 'fato_despesa' AS tabela, municipio_id, exercicio, count(*), coalesce(sum(valor_empenhado), 0),
           coalesce(sum(valor_liquidado), 0), coalesce(sum(valor_pago), 0), NULL, NULL
    FROM fato_despesa GROUP BY municipio_id, exercicio
    UNION ALL
    SELECT 'fato_receita', municipio_id, exercicio, count(*),
           NULL, NULL, NULL, coalesce(sum(previsao), 0), coalesce(sum(arrecadacao), 0)
    FROM fato_receita GROUP BY municipio_id, exercicio
)
SELECT tabela, municipio_id, exercicio, linhas,
       COLUMNS('empenhado|liquidado|pago|previsao|arrecadacao')::DECIMAL(28, 2), origem
FROM (
    SELECT *, 'rebuilt' AS origem FROM rebuilt SEMI JOIN stale USING (tabela, municipio_id, exercicio)
    UNION ALL
    SELECT *, 'kept' FROM given ANTI JOIN stale USING (tabela, municipio_id, exercicio)
)
