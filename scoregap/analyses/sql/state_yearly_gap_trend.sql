WITH scored AS (SELECT *, maths AS score, uf AS part FROM (${cleaned_candidates}) WHERE regiao IS NOT NULL),
gaps AS (
    SELECT part AS uf, ano, qtd_participantes,
        gap_escola_privada_publica AS school_gap, gap_renda_alta_baixa AS income_gap
    FROM (${cohort_gaps})
)
SELECT *,
    school_gap - lag(school_gap) OVER history AS school_gap_change,
    income_gap - lag(income_gap) OVER history AS income_gap_change,
    school_gap - first_value(school_gap) OVER history AS school_gap_since_base
FROM gaps
WINDOW history AS (PARTITION BY uf ORDER BY ano)
