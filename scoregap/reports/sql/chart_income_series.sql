SELECT faixa_renda, ordem_renda, nota_media_geral FROM (${ordered_income_bands}) WHERE faixa_renda IS NOT NULL
