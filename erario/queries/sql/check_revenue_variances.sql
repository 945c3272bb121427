SELECT municipio_id, exercicio, codigo, especificacao, subitem,
       coalesce(para_mais, 0) AS para_mais, coalesce(para_menos, 0) AS para_menos,
       greatest(gain, 0)::DECIMAL(28, 2) AS mais_esperado, greatest(-gain, 0)::DECIMAL(28, 2) AS menos_esperado
FROM (
    SELECT *, (coalesce(arrecadacao, 0) - coalesce(previsao, 0))
              * CASE WHEN regexp_matches(subitem, '[^\s\v\x85\pZ]') THEN -1 ELSE 1 END AS gain
    FROM revenue_rows
)
WHERE coalesce(para_mais, 0) <> mais_esperado OR coalesce(para_menos, 0) <> menos_esperado
