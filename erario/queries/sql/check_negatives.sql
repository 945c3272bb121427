SELECT *
FROM (
    SELECT 'fato_despesa' AS tabela, municipio_id, exercicio, entidade, NULL AS especificacao,
           unnest(['valor_empenhado', 'valor_liquidado', 'valor_pago']) AS campo,
           unnest([valor_empenhado, valor_liquidado, valor_pago]) AS valor
    FROM fato_despesa
    UNION ALL
    SELECT 'fato_receita', municipio_id, exercicio, NULL, especificacao,
           unnest(['previsao', 'arrecadacao']), unnest([previsao, arrecadacao])
    FROM trimmed_revenue
    WHERE strip_accents(lower(CASE WHEN deduction = '' THEN label ELSE deduction END)) NOT IN (
        'renuncia', 'restituicoes', 'descontos concedidos', 'outras deducoes',
        'deducoes de receita para a formacao do fundeb'
    )
)
WHERE valor < 0
