SELECT regiao, ${subject_means}
FROM (${cleaned_candidates})
WHERE regiao IS NOT NULL
GROUP BY regiao
