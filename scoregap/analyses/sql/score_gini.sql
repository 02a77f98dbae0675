WITH placed AS (
    SELECT ano, uf, total, row_number() OVER (PARTITION BY ano, uf ORDER BY total) AS place
    FROM (${dated_candidates})
    WHERE regiao IS NOT NULL
)
SELECT ano, uf, count(*) AS row_count, avg(total) / 5 AS mean_score,
    if(sum(total) > 0, (2 * sum(place * total) - (count(*) + 1) * sum(total)) / (count(*) * sum(total)), NULL) AS gini
FROM placed
GROUP BY ano, uf
