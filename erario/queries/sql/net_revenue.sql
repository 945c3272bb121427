SELECT municipio_id, ano, codigo, bruta, deducoes, (bruta - deducoes)::DECIMAL(28, 2) AS liquida, publicada,
       CASE WHEN bruta > 0 THEN deducoes / bruta END AS deducao_share
FROM (
    SELECT municipio_id, exercicio AS ano, nullif(code, '') AS codigo,
           coalesce(sum(arrecadacao) FILTER (deduction = ''), 0)::DECIMAL(28, 2) AS bruta,
           coalesce(sum(abs(arrecadacao)) FILTER (deduction <> ''), 0)::DECIMAL(28, 2) AS deducoes,
           coalesce(sum(arrecadacao), 0)::DECIMAL(28, 2) AS publicada
    FROM trimmed_revenue
    GROUP BY ALL
)
