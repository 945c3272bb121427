WITH published (kpi, municipio_id, ano, valor) AS (
    SELECT 'execucao_global_anual', municipio_id, ano, pago FROM execution_global
    UNION ALL
    SELECT 'execucao_por_entidade_anual', municipio_id, ano, coalesce(pago, 0) FROM execution_by_entity
    UNION ALL
    SELECT 'execucao_por_funcao_anual', municipio_id, ano, coalesce(pago, 0) FROM execution_by_function
    UNION ALL
    SELECT 'execucao_por_orgao_unidade_anual', municipio_id, ano, coalesce(pago, 0) FROM execution_by_agency_unit
    UNION ALL
    SELECT 'superavit_deficit_anual', municipio_id, ano, pago FROM surplus_deficit
    UNION ALL
    SELECT 'validations_fatos_vs_staging', municipio_id, ano, despesa_pago FROM fact_totals
    UNION ALL
    SELECT 'receita_prevista_arrecadada_anual', municipio_id, ano, arrecadado FROM revenue_gap
    UNION ALL
    SELECT 'receita_por_codigo_anual', municipio_id, ano, coalesce(arrecadacao, 0) FROM revenue_by_code
    UNION ALL
    SELECT 'data_coverage_report', municipio_id, ano, NULL FROM spine
)
SELECT kpi, municipio_id, ano, count(*) AS linhas, sum(valor)::DECIMAL(28, 2) AS controle
FROM published
WHERE ano BETWEEN 2018 AND 2025
GROUP BY ALL
