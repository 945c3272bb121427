WITH expenses AS (
    SELECT municipio_id, ano AS exercicio, coalesce(empenhado, 0) AS fato_empenhado,
           coalesce(liquidado, 0) AS fato_liquidado, coalesce(pago, 0) AS fato_pago
    FROM expense_totals
), revenue AS (
    SELECT municipio_id, ano AS exercicio, previsto AS fato_previsao, arrecadado AS fato_arrecadacao
    FROM revenue_totals
)
SELECT municipio_id, exercicio,
       fato_empenhado, empenhado AS stg_empenhado,
       fato_liquidado, liquidado AS stg_liquidado,
       fato_pago, pago AS stg_pago,
       fato_previsao, previsao AS stg_previsao,
       fato_arrecadacao, arrecadacao AS stg_arrecadacao,
       abs(fato_empenhado - empenhado)::DECIMAL(28, 2) AS diff_emp,
       abs(fato_liquidado - liquidado)::DECIMAL(28, 2) AS diff_liq,
       abs(fato_pago - pago)::DECIMAL(28, 2) AS diff_pag,
       abs(fato_previsao - previsao)::DECIMAL(28, 2) AS diff_prev,
       abs(fato_arrecadacao - arrecadacao)::DECIMAL(28, 2) AS diff_arr
FROM staging_totals
LEFT JOIN expenses USING (municipio_id, exercicio)
LEFT JOIN revenue USING (municipio_id, exercicio)
WHERE exercicio BETWEEN 2018 AND 2025
  AND (diff_emp >= 1 OR diff_liq >= 1 OR diff_pag >= 1 OR diff_prev >= 1 OR diff_arr >= 1)
