SELECT municipio_id, 'fato_despesa' AS tabela, ano AS ano_ausente
FROM spine ANTI JOIN expense_totals USING (municipio_id, ano)
UNION ALL
SELECT municipio_id, 'fato_receita', ano
FROM spine ANTI JOIN revenue_totals USING (municipio_id, ano)
