WITH matched AS (
    SELECT *, avg(total) FILTER (tp_dependencia = 4) OVER (PARTITION BY ano) / 5 AS private_mean
    FROM (${candidates_with_returns})
    WHERE census_id IS NOT NULL
)
SELECT ano, tp_dependencia, tp_localizacao, count(*) AS row_count, count(DISTINCT co_escola) AS school_count,
    avg(total) / 5 AS mean_score, any_value(private_mean) - mean_score AS gap_to_private
FROM matched
GROUP BY ano, tp_dependencia, tp_localizacao
