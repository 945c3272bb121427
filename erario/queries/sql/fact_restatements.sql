WITH amounts AS (
    SELECT versao, tabela, municipio_id, exercicio,
           unnest(['valor_empenhado', 'valor_liquidado', 'valor_pago', 'previsao', 'arrecadacao']) AS campo,
           unnest([empenhado, liquidado, pago, previsao, arrecadacao]) AS valor
    FROM facts_as_of
)
SELECT tabela, municipio_id, exercicio, campo,
       max(valor) FILTER (versao = 2) AS antes, max(valor) FILTER (versao = 3) AS depois,
       (depois - coalesce(antes, 0))::DECIMAL(28, 2) AS diferenca
FROM amounts
GROUP BY tabela, municipio_id, exercicio, campo
HAVING antes IS DISTINCT FROM depois
