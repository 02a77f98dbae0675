SELECT row_id, batch_year, numero_inscricao, c.uf, c.faixa_renda, overall_score AS nota_media,
    nota_media_geral AS band_mean, overall_score - nota_media_geral AS band_difference, gap_privada_publica AS state_gap
FROM (${cleaned_candidates}) AS c
JOIN (${gold_income_scores}) AS b ON b.faixa_renda IS NOT DISTINCT FROM nullif(c.faixa_renda, 'Não informado')
LEFT JOIN (${gold_school_gap}) AS s ON s.uf = c.uf
