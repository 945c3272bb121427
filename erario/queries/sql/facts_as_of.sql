-- Each version as a full rebuild from the rows it knows. A row is first known to the version in `known_from`.
WITH lines AS (
    SELECT 'fato_despesa' AS tabela, municipio_id, exercicio, [entidade, funcao, orgao, unidade] AS labels, dt_extracao,
           coalesce(empenhado, 0) AS empenhado, coalesce(liquidado, 0) AS liquidado, coalesce(pago, 0) AS pago
    FROM expense_rows
    UNION ALL BY NAME
    SELECT 'fato_receita' AS tabela, municipio_id, exercicio, [codigo, especificacao, subitem] AS labels, dt_extracao,
           coalesce(previsao, 0) AS previsao, coalesce(arrecadacao, 0) AS arrecadacao
    FROM revenue_rows
), dated AS (
    SELECT *, CASE
        WHEN epoch_us(dt_extracao) < epoch_us(TIMESTAMP '2026-01-01') THEN 1
        WHEN epoch_us(dt_extracao) < epoch_us(TIMESTAMP '2026-06-01') THEN 2
        ELSE 3
    END AS known_from
    FROM lines
)
SELECT versao::INTEGER AS versao, tabela, municipio_id, exercicio, max(known_from) AS desde,
       count(DISTINCT labels) AS linhas,
       sum(empenhado)::DECIMAL(28, 2) AS empenhado, sum(liquidado)::DECIMAL(28, 2) AS liquidado,
       sum(pago)::DECIMAL(28, 2) AS pago,
       sum(previsao)::DECIMAL(28, 2) AS previsao, sum(arrecadacao)::DECIMAL(28, 2) AS arrecadacao
FROM (SELECT *, unnest(range(known_from, 4)) AS versao FROM dated)
GROUP BY ALL
