WITH levels AS (
    SELECT ano,
        unnest([10, 25, 50, 75, 90])::BIGINT AS percentile_level,
        unnest(quantile_cont(nota_matematica, [.1, .25, .5, .75, .9]) FILTER (tipo_escola_codigo = 2)) AS public_score,
        unnest(quantile_cont(nota_matematica, [.1, .25, .5, .75, .9]) FILTER (tipo_escola_codigo = 3)) AS private_score,
        unnest(quantile_cont(nota_matematica, [.1, .25, .5, .75, .9]) FILTER (ordem_renda = 1)) AS low_income_score,
        unnest(quantile_cont(nota_matematica, [.1, .25, .5, .75, .9]) FILTER (ordem_renda = 5)) AS high_income_score
    FROM (${dated_candidates})
    GROUP BY ano
)
SELECT *, private_score - public_score AS school_gap, high_income_score - low_income_score AS income_gap FROM levels
