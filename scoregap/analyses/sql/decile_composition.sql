WITH placed AS (
    SELECT ano, faixa_renda,
        1 + 10 * (rank() OVER (PARTITION BY ano ORDER BY total) - 1) // count(*) OVER (PARTITION BY ano) AS decile
    FROM (${dated_candidates})
)
SELECT ano, decile, faixa_renda, count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY ano, decile) AS pct_of_decile,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY ano, faixa_renda) AS pct_of_band
FROM placed
GROUP BY ano, decile, faixa_renda
