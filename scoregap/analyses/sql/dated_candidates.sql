-- The cleaned candidates that state an exam year.
SELECT * FROM (${cleaned_candidates}) WHERE ano IS NOT NULL
