WITH bands AS (SELECT *, round(10 * nota_media_geral) AS tenths FROM (${ordered_income_bands}))
SELECT faixa_renda, qtd_participantes, nota_media_geral,
    rank() OVER (ORDER BY tenths DESC) AS ranking_desempenho,
    (tenths - lag(tenths) OVER rising) / 10 AS variacao_vs_faixa_anterior,
    (tenths - first_value(tenths) OVER rising) / 10 AS gap_vs_faixa_mais_baixa,
    round(1000 * qtd_participantes / nullif(sum(qtd_participantes) OVER (), 0)) / 10 AS pct_do_total_participantes
FROM bands
WINDOW rising AS (ORDER BY ordem_renda NULLS LAST)
