WITH raw AS (SELECT * FROM candidates)
SELECT row_id, batch_year, nu_inscricao,
    CASE WHEN NOT has_all_scores THEN 'missing_score' WHEN NOT is_usable THEN 'invalid_status' ELSE 'duplicate' END
        AS reject_reason,
    if(is_usable, min(row_id) OVER (PARTITION BY batch_year, nu_inscricao, is_usable), NULL) AS kept_row_id
FROM (${parsed_rows})
QUALIFY kept_row_id IS DISTINCT FROM row_id
