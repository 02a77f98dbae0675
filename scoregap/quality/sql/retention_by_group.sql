WITH raw AS (SELECT * FROM candidates),
judged AS (
    SELECT batch_year, faixa_renda, tipo_escola, regiao, row_id IN (SELECT row_id FROM (${silver_rows})) AS kept
    FROM (${parsed_rows})
)
SELECT batch_year, dimension_name, group_label, count(*) AS linhas_antes, count(*) FILTER (kept) AS linhas_depois,
    100 * linhas_depois / linhas_antes AS pct_retido
FROM judged UNPIVOT INCLUDE NULLS (group_label FOR dimension_name IN (faixa_renda, tipo_escola, regiao))
GROUP BY batch_year, dimension_name, group_label
