SELECT nullif(faixa_renda, 'Não informado') AS faixa_renda, ${subject_means}
FROM (${cleaned_candidates})
GROUP BY 1
