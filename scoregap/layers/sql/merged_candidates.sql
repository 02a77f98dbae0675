-- Silver of the first delivery with the late results applied.
WITH stored AS (${cleaned_candidates}),
raw AS (SELECT * FROM late_results WHERE nu_inscricao IS NOT NULL),
winners AS (
    SELECT * FROM (${usable_rows})
    QUALIFY row_number() OVER (
        PARTITION BY batch_year, numero_inscricao ORDER BY released_at DESC NULLS LAST, row_id DESC
    ) = 1
)
SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN winners USING (batch_year, numero_inscricao)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN stored USING (batch_year, numero_inscricao)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN stored USING (batch_year, numero_inscricao)
