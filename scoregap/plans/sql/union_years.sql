SELECT batch_year, ${silver_columns},
    faixa_renda, renda_descricao, tipo_escola, regiao, co_municipio_prova, no_municipio_prova, co_escola, tx_observacao
FROM (${cleaned_csv_records})
