WITH years AS (${gold_yearly_gaps})
SELECT own.*,
    own.gap_escola_privada_publica - earlier.gap_escola_privada_publica AS variacao_gap_escola_vs_ano_anterior,
    own.gap_renda_alta_baixa - earlier.gap_renda_alta_baixa AS variacao_gap_renda_vs_ano_anterior,
    (SELECT gap_escola_privada_publica FROM years ORDER BY ano LIMIT 1) AS gap_escola_ano_base,
    own.gap_escola_privada_publica - (SELECT gap_escola_privada_publica FROM years ORDER BY ano LIMIT 1)
        AS variacao_acumulada_desde_ano_base
FROM years AS own ASOF LEFT JOIN years AS earlier ON own.ano > earlier.ano
