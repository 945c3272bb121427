SELECT municipio_id, ano, 'fato_despesa_totais' AS name,
       unnest(['empenhado', 'liquidado', 'pago']) AS medida, unnest([empenhado, liquidado, pago]) AS valor
FROM spine LEFT JOIN expense_totals USING (municipio_id, ano)
UNION ALL
SELECT municipio_id, ano, 'fato_receita_totais', unnest(['previsto', 'arrecadado']), unnest([previsto, arrecadado])
FROM spine LEFT JOIN revenue_totals USING (municipio_id, ano)
