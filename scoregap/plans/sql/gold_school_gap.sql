WITH silver AS (${cleaned_candidates})
SELECT * FROM (${state_gaps})
