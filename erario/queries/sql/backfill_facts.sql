SELECT 'fato_despesa' AS tabela, municipio_id, exercicio, count(*) AS linhas,
       coalesce(sum(valor_empenhado), 0)::DECIMAL(28, 2) AS empenhado,
       coalesce(sum(valor_liquidado), 0)::DECIMAL(28, 2) AS liquidado,
       coalesce(sum(valor_pago), 0)::DECIMAL(28, 2) AS pago
FROM restated_expenses GROUP BY ALL
UNION ALL BY NAME
SELECT 'fato_receita' AS tabela, municipio_id, exercicio, count(*) AS linhas,
       coalesce(sum(previsao), 0)::DECIMAL(28, 2) AS previsao,
       coalesce(sum(arrecadacao), 0)::DECIMAL(28, 2) AS arrecadacao
FROM restated_revenue GROUP BY ALL
