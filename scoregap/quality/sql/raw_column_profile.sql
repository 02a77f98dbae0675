SELECT batch_year, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (cell IN ('', 'nan', 'None')) AS placeholder_count,
    count(DISTINCT cell) AS distinct_count, max(length(cell)) AS max_length
FROM candidates
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, batch_year, released_at))))
GROUP BY batch_year, column_name
