WITH letters AS (
    SELECT ano, renda_codigo, count(*) AS row_count, avg(total) / 5 AS mean_score
    FROM (${dated_candidates})
    WHERE regexp_full_match(renda_codigo, '[A-Q]')
    GROUP BY ano, renda_codigo
)
SELECT *,
    mean_score - lag(mean_score) OVER rising AS step_from_previous,
    mean_score - first_value(mean_score) OVER rising AS gap_from_lowest,
    100 * row_count / sum(row_count) OVER (PARTITION BY ano) AS pct_of_year
FROM letters
WINDOW rising AS (PARTITION BY ano ORDER BY renda_codigo)
