SELECT exercicio AS ano, (4 - bit_count(grouping(regiao, municipio_id, entidade, orgao)))::INTEGER AS nivel,
       regiao, municipio_id, entidade, orgao,
       coalesce(sum(valor_empenhado), 0)::DECIMAL(28, 2) AS empenhado,
       coalesce(sum(valor_liquidado), 0)::DECIMAL(28, 2) AS liquidado,
       coalesce(sum(valor_pago), 0)::DECIMAL(28, 2) AS pago,
       CASE WHEN empenhado > 0 THEN liquidado / empenhado END AS taxa_liquidacao,
       CASE WHEN liquidado > 0 THEN pago / liquidado END AS taxa_pagamento
FROM fato_despesa LEFT JOIN municipios USING (municipio_id)
GROUP BY exercicio, ROLLUP (regiao, municipio_id, entidade, orgao)
