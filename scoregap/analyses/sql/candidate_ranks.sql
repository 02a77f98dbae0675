SELECT row_id, ano, uf, overall_score,
    rank() OVER (PARTITION BY ano ORDER BY total DESC) AS national_rank,
    if(regiao IS NULL, NULL, rank() OVER (PARTITION BY ano, uf ORDER BY total DESC)) AS state_rank,
    100 * (rank() OVER (PARTITION BY ano ORDER BY total) - 1) / count(*) OVER (PARTITION BY ano) AS pct_below
FROM (${dated_candidates})
