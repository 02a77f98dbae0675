WITH checks AS (
    SELECT batch_year,
        regexp_full_match(numero_inscricao, '\d{16}') AS id_format,
        ano = batch_year AS year_matches_batch,
        uf IN (SELECT uf FROM states) AS known_state,
        tipo_escola_codigo BETWEEN 1 AND 3 AS known_school_type,
        regexp_full_match(renda_codigo, '[A-Q]') AS known_income,
        least(sciences, humanities, languages, maths, essay) >= 0
            AND greatest(sciences, humanities, languages, maths, essay) <= 1000 AS score_range
    FROM (${cleaned_candidates})
)
SELECT batch_year, rule_name, count(*) AS checked_rows, count(*) FILTER (sound IS NOT TRUE) AS failed_rows,
    100 * failed_rows <= checked_rows AS passed
FROM checks UNPIVOT INCLUDE NULLS (sound FOR rule_name IN (COLUMNS(* EXCLUDE (batch_year))))
GROUP BY batch_year, rule_name
