WITH scored AS (
    SELECT *,
        unnest(['nota_ciencias_natureza', 'nota_ciencias_humanas', 'nota_linguagens', 'nota_matematica',
                'nota_redacao', 'nota_geral']) AS part,
        unnest([sciences, humanities, languages, maths, essay, total * 0.2]) AS score
    FROM (${cleaned_candidates})
)
SELECT * RENAME (part AS subject) FROM (${cohort_gaps})
