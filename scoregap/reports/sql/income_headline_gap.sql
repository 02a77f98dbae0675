SELECT max(nota_media_geral) FILTER (faixa_renda = 'Alta renda') AS nota_media_renda_alta,
    max(nota_media_geral) FILTER (faixa_renda = 'Baixa renda') AS nota_media_renda_baixa,
    round(nota_media_renda_alta - nota_media_renda_baixa, 1) AS gap_renda_alta_baixa
FROM (${gold_income_scores})
