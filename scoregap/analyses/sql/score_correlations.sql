WITH variables AS (
    SELECT row_id, ano,
        unnest(['income_level', 'nota_ciencias_natureza', 'nota_ciencias_humanas', 'nota_linguagens',
                'nota_matematica', 'nota_redacao']) AS variable,
        unnest([if(ordem_renda IS NULL, NULL, ascii(renda_codigo) - 64), sciences, humanities, languages, maths, essay])
            AS amount
    FROM (${dated_candidates})
)
SELECT a.ano, a.variable AS variable_a, b.variable AS variable_b, count(a.amount + b.amount) AS pair_rows,
    nullif(corr(a.amount, b.amount), 'nan') AS correlation
FROM variables AS a JOIN variables AS b ON a.row_id = b.row_id AND a.variable < b.variable
GROUP BY ALL
