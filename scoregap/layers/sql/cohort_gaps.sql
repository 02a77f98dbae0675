-- The cohort means and gaps per `ano` and `part` of `scored`, whose `score` is an exact decimal.
WITH sums AS (
    SELECT ano, part, count(*) AS qtd_participantes,
        sum(10 * score) FILTER (tipo_escola = 'Pública') AS public_sum,
        sum(10 * score) FILTER (tipo_escola = 'Privada') AS private_sum,
        sum(10 * score) FILTER (faixa_renda = 'Baixa renda') AS low_sum,
        sum(10 * score) FILTER (faixa_renda = 'Alta renda') AS high_sum,
        count(*) FILTER (tipo_escola = 'Pública') AS public_rows,
        count(*) FILTER (tipo_escola = 'Privada') AS private_rows,
        count(*) FILTER (faixa_renda = 'Baixa renda') AS low_rows,
        count(*) FILTER (faixa_renda = 'Alta renda') AS high_rows
    FROM scored
    WHERE ano IS NOT NULL
    GROUP BY ano, part
)
SELECT ano, part, qtd_participantes,
    round_even(public_sum / public_rows, 0) / 10 AS nota_media_publica,
    round_even(private_sum / private_rows, 0) / 10 AS nota_media_privada,
    round_even((private_sum * public_rows - public_sum * private_rows) / (private_rows * public_rows), 0) / 10
        AS gap_escola_privada_publica,
    round_even(low_sum / low_rows, 0) / 10 AS nota_media_renda_baixa,
    round_even(high_sum / high_rows, 0) / 10 AS nota_media_renda_alta,
    round_even((high_sum * low_rows - low_sum * high_rows) / (high_rows * low_rows), 0) / 10 AS gap_renda_alta_baixa
FROM sums
