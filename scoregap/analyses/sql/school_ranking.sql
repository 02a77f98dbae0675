WITH schools AS (
    SELECT ano, co_escola, count(*) AS row_count, round_even(2 * sum(total) / count(*), 0) / 10 AS mean_score
    FROM (${dated_candidates})
    WHERE regexp_full_match(co_escola, '\d{8}')
    GROUP BY ano, co_escola
    HAVING count(*) >= 10
)
SELECT *,
    rank() OVER (PARTITION BY ano ORDER BY mean_score DESC) AS year_rank,
    mean_score - lag(mean_score) OVER (PARTITION BY co_escola ORDER BY ano) AS score_change
FROM schools
