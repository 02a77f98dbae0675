SELECT ano, unnest(['Gap Escola', 'Gap Renda']) AS serie,
    unnest([gap_escola_privada_publica, gap_renda_alta_baixa]) AS gap
FROM (${gold_yearly_gaps})
