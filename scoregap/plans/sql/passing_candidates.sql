-- The screened Silver of the years that fail no rule.
SELECT * FROM (${cleaned_screened})
WHERE batch_year NOT IN (
    SELECT batch_year FROM (${silver_quality_gate cleaned_candidates=cleaned_screened}) WHERE NOT passed
)
