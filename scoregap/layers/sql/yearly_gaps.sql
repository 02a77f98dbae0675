-- The yearly table of `silver`.
WITH scored AS (SELECT *, maths AS score, 0 AS part FROM silver)
SELECT * EXCLUDE (part) FROM (${cohort_gaps})
