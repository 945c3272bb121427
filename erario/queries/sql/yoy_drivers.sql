WITH jumps AS (
    SELECT municipio_id, ano, lag(ano) OVER years AS ano_anterior, lag(coalesce(pago, 0)) OVER years AS earlier,
           coalesce(pago, 0) - earlier AS change
    FROM expense_totals
    WINDOW years AS (PARTITION BY municipio_id ORDER BY ano)
    QUALIFY earlier <> 0 AND abs(change) >= 0.30 * abs(earlier)
), moves AS (
    SELECT municipio_id, ano, ano_anterior, change, dobrada,
           coalesce(sum(valor_pago) FILTER (exercicio = ano), 0)::DECIMAL(28, 2) AS pago,
           coalesce(sum(valor_pago) FILTER (exercicio = ano_anterior), 0)::DECIMAL(28, 2) AS pago_anterior
    FROM jumps JOIN folded_expenses USING (municipio_id)
    WHERE exercicio IN (ano, ano_anterior)
    GROUP BY ALL
)
SELECT municipio_id, ano AS exercicio,
       row_number() OVER (
           PARTITION BY municipio_id, ano ORDER BY abs(pago - pago_anterior) DESC, dobrada
       )::INTEGER AS posicao,
       ano_anterior, dobrada AS entidade, pago, pago_anterior, (pago - pago_anterior)::DECIMAL(28, 2) AS variacao,
       variacao / change AS contribuicao
FROM moves
QUALIFY posicao <= 3
