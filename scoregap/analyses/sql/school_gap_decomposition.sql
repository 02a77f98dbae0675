WITH compared AS (
    SELECT ano, maths, tipo_escola_codigo = 3 AS is_private,
        avg(maths) FILTER (tipo_escola_codigo = 2) OVER letter AS public_mean_of_letter
    FROM (${dated_candidates})
    WHERE tipo_escola_codigo IN (2, 3) AND regexp_full_match(renda_codigo, '[A-Q]')
    WINDOW letter AS (PARTITION BY ano, renda_codigo)
    QUALIFY count(DISTINCT tipo_escola_codigo) OVER letter = 2
)
SELECT ano, count(*) FILTER (NOT is_private) AS public_rows, count(*) FILTER (is_private) AS private_rows,
    avg(maths) FILTER (is_private) - avg(maths) FILTER (NOT is_private) AS total_gap,
    avg(maths - public_mean_of_letter) FILTER (is_private) AS within_income_gap,
    total_gap - within_income_gap AS income_mix_gap
FROM compared
GROUP BY ano
