WITH raw AS (SELECT *, 'late_results' AS _source FROM late_results WHERE nu_inscricao IS NOT NULL)
SELECT batch_year, row_id, ${silver_columns}, faixa_renda, renda_descricao, tipo_escola, regiao, _source
FROM (SELECT * FROM (${reloaded_candidates}) UNION ALL BY NAME SELECT * FROM (${usable_rows}))
QUALIFY row_number() OVER (
    PARTITION BY batch_year, numero_inscricao
    ORDER BY _source <> 'late_results', released_at DESC NULLS LAST, row_id DESC
) = 1
