SELECT nullif(faixa_renda, 'Não informado') AS faixa_renda, ${subject_means}
FROM (${cleaned_candidates})
WHERE batch_year IN (2021, 2022, 2023)
GROUP BY 1
