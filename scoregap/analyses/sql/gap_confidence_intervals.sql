SELECT uf,
    count(*) FILTER (tipo_escola_codigo = 2) AS public_rows,
    count(*) FILTER (tipo_escola_codigo = 3) AS private_rows,
    avg(score) FILTER (tipo_escola_codigo = 3) - avg(score) FILTER (tipo_escola_codigo = 2) AS gap,
    sqrt(var_samp(score) FILTER (tipo_escola_codigo = 2) / public_rows
         + var_samp(score) FILTER (tipo_escola_codigo = 3) / private_rows) AS standard_error,
    gap - 1.96 * standard_error AS gap_low,
    gap + 1.96 * standard_error AS gap_high
FROM (SELECT *, (maths + essay) * 0.5 AS score FROM (${cleaned_candidates}) WHERE regiao IS NOT NULL)
GROUP BY uf
HAVING public_rows > 1 AND private_rows > 1
