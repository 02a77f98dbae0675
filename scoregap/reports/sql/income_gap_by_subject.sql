SELECT faixa_renda, measure_name, nota_media,
    round(nota_media - arg_min(nota_media, ordem_renda) OVER (PARTITION BY measure_name), 2) AS gap_vs_faixa_mais_baixa
FROM (${ordered_income_bands}) UNPIVOT (nota_media FOR measure_name IN (COLUMNS('^nota_media_')))
WHERE faixa_renda IS NOT NULL
