SELECT grouping(ano, regiao, faixa_renda, tipo_escola) AS total_mask, ano, regiao, faixa_renda, tipo_escola,
    count(*) AS row_count, avg(total) / 5 AS mean_score, stddev_samp(overall_score) AS score_stddev
FROM (${cleaned_candidates})
GROUP BY CUBE (ano, regiao, faixa_renda, tipo_escola)
HAVING count(*) > 0
