SELECT batch_year, row_number() OVER (PARTITION BY batch_year ORDER BY row_id) AS sort_position,
    numero_inscricao, uf, regiao, tipo_escola, faixa_renda, nota_matematica
FROM (${cleaned_candidates})
QUALIFY sort_position <= 5
