WITH raw AS (SELECT * FROM candidates),
coded AS (SELECT batch_year, sg_uf_prova, q006, tipo_escola_codigo::VARCHAR AS tp_escola FROM (${parsed_rows})),
counts AS (
    SELECT batch_year, column_name, code_value, count(*) AS row_count
    FROM coded UNPIVOT INCLUDE NULLS (code_value FOR column_name IN (sg_uf_prova, q006, tp_escola))
    GROUP BY ALL
)
SELECT *,
    100 * row_count / sum(row_count) OVER (PARTITION BY batch_year, column_name) AS pct_of_batch,
    CASE column_name
        WHEN 'sg_uf_prova' THEN code_value IN (SELECT uf FROM states)
        WHEN 'q006' THEN regexp_full_match(code_value, '[A-Q]')
        ELSE code_value IN ('1', '2', '3')
    END IS TRUE AS is_known,
    row_number() OVER (PARTITION BY column_name, code_value ORDER BY batch_year) = 1 AS is_new
FROM counts
