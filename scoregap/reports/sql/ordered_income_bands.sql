-- The income table with each band's place.
SELECT *,
    list_position(['Baixa renda', 'Média-baixa renda', 'Média renda', 'Média-alta renda', 'Alta renda'], faixa_renda)
        ::BIGINT AS ordem_renda
FROM (${gold_income_scores})
