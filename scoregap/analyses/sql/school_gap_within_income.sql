SELECT regiao, faixa_renda,
    count(*) FILTER (tipo_escola_codigo = 2) AS public_rows,
    count(*) FILTER (tipo_escola_codigo = 3) AS private_rows,
    avg(total) FILTER (tipo_escola_codigo = 2) / 5 AS public_mean,
    avg(total) FILTER (tipo_escola_codigo = 3) / 5 AS private_mean,
    private_mean - public_mean AS gap
FROM (${cleaned_candidates})
WHERE regiao IS NOT NULL AND tipo_escola_codigo IN (2, 3)
GROUP BY regiao, faixa_renda
