SELECT batch_year, row_id, ${silver_columns}, faixa_renda, renda_descricao, tipo_escola, regiao, _source
FROM (${reloaded_candidates})
