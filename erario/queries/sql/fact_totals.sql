SELECT municipio_id, ano, empenhado AS despesa_empenhado, liquidado AS despesa_liquidado, pago AS despesa_pago,
       previsto AS receita_previsto, arrecadado AS receita_arrecadado
FROM execution_global JOIN revenue_gap USING (municipio_id, ano)
