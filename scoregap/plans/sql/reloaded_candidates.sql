-- Silver after the reissued years have replaced those of the first delivery.
WITH raw AS (
    SELECT *, 'candidate_reissues' AS _source FROM candidate_reissues
    UNION ALL
    SELECT *, 'candidates' FROM candidates ANTI JOIN candidate_reissues USING (batch_year)
)
${silver_rows}
