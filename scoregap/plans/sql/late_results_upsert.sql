SELECT batch_year, ${silver_columns}, faixa_renda, renda_descricao, tipo_escola, regiao, merge_action
FROM (${merged_candidates})
