SELECT row_id, batch_year, released_at, ${silver_columns},
    co_municipio_prova, co_escola, tx_observacao, faixa_renda, renda_descricao, tipo_escola, regiao
FROM (${cleaned_candidates})
