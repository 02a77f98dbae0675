SELECT row_id, batch_year, row_number() OVER (PARTITION BY batch_year ORDER BY row_id) - 1 AS batch_position,
    printf('%d%012d', batch_year, batch_position) AS new_inscricao
FROM candidates
