SELECT raw.batch_year, count(*) AS linhas_antes, count(silver.row_id) AS linhas_depois,
    round_even(1000 * linhas_depois / linhas_antes, 0) / 10 AS pct_retido
FROM candidates AS raw LEFT JOIN (${cleaned_candidates}) AS silver ON raw.row_id = silver.row_id
GROUP BY raw.batch_year
