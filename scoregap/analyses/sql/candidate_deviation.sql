SELECT row_id, ano, overall_score,
    if(co_municipio_prova IS NULL, NULL, total - avg(total) OVER (PARTITION BY ano, co_municipio_prova)) / 5
        AS municipal_deviation,
    if(uf IS NULL, NULL, total - avg(total) OVER (PARTITION BY ano, uf)) / 5 AS state_deviation,
    (total - avg(total) OVER nation) / 5 AS national_deviation,
    if(min(total) OVER nation < max(total) OVER nation,
       national_deviation / stddev_pop(overall_score) OVER nation, NULL) AS z_score
FROM (${dated_candidates})
WINDOW nation AS (PARTITION BY ano)
