WITH gaps AS (SELECT *, round(10 * gap_privada_publica) AS tenths FROM (${gold_school_gap}))
SELECT uf, regiao, nota_media_publica, nota_media_privada, gap_privada_publica,
    rank() OVER (country ORDER BY tenths DESC NULLS LAST) AS ranking_nacional,
    rank() OVER (region ORDER BY tenths DESC NULLS LAST) AS ranking_regional,
    round(avg(tenths) OVER region) / 10 AS gap_medio_regiao,
    round(tenths - avg(tenths) OVER country) / 10 AS desvio_vs_media_nacional
FROM gaps
WINDOW country AS (), region AS (PARTITION BY regiao)
