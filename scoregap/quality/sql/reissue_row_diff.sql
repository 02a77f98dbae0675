WITH earlier AS (SELECT * FROM (${cleaned_candidates}) SEMI JOIN candidate_reissues USING (batch_year)),
raw AS (SELECT * FROM candidate_reissues),
later AS (${silver_rows}),
pairs AS (
    SELECT coalesce(a.batch_year, b.batch_year) AS batch_year,
        coalesce(a.numero_inscricao, b.numero_inscricao) AS numero_inscricao,
        CASE WHEN a.row_id IS NULL THEN 'added' WHEN b.row_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
        if(change_type = 'changed', concat_ws(',',
            if(a.ano IS DISTINCT FROM b.ano, 'ano', NULL),
            if(a.nota_ciencias_humanas <> b.nota_ciencias_humanas, 'nota_ciencias_humanas', NULL),
            if(a.nota_ciencias_natureza <> b.nota_ciencias_natureza, 'nota_ciencias_natureza', NULL),
            if(a.nota_linguagens <> b.nota_linguagens, 'nota_linguagens', NULL),
            if(a.nota_matematica <> b.nota_matematica, 'nota_matematica', NULL),
            if(a.nota_redacao <> b.nota_redacao, 'nota_redacao', NULL),
            if(a.renda_codigo IS DISTINCT FROM b.renda_codigo, 'renda_codigo', NULL),
            if(a.tipo_escola_codigo IS DISTINCT FROM b.tipo_escola_codigo, 'tipo_escola_codigo', NULL),
            if(a.uf IS DISTINCT FROM b.uf, 'uf', NULL)
        ), NULL) AS changed_columns,
        a.row_id AS old_row_id,
        b.row_id AS new_row_id
    FROM earlier AS a
    FULL JOIN later AS b ON a.batch_year = b.batch_year AND a.numero_inscricao IS NOT DISTINCT FROM b.numero_inscricao
)
SELECT * FROM pairs WHERE changed_columns IS DISTINCT FROM ''
