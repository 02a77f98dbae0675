WITH gaps AS (SELECT *, round(100 * gap_privada_publica) AS hundredths FROM (${gold_school_gap}))
SELECT uf, regiao, nota_media_publica, nota_media_privada, gap_privada_publica,
    rank() OVER (country ORDER BY hundredths DESC NULLS LAST) AS ranking_gap_nacional,
    rank() OVER (region ORDER BY hundredths DESC NULLS LAST) AS ranking_gap_na_regiao,
    round(avg(hundredths) OVER region) / 100 AS gap_medio_da_regiao,
    round(hundredths - avg(hundredths) OVER country) / 100 AS desvio_vs_media_nacional
FROM gaps
WINDOW country AS (), region AS (PARTITION BY regiao)
