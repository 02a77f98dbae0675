-- The archived records as raw rows, numbered in their order of delivery.
WITH records AS (
    SELECT *,
        map(names, [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '') FOR field IN fields])
            AS cell
    FROM (${csv_fields})
    WHERE is_record
)
SELECT
    row_number() OVER (ORDER BY file_id, line_id) AS row_id,
    list_has_all(names, ${exam_column_names}) AS file_is_usable,
    batch_year,
    cell['nu_inscricao'] AS nu_inscricao,
    cell['nu_ano'] AS nu_ano,
    cell['sg_uf_prova'] AS sg_uf_prova,
    cell['tp_escola'] AS tp_escola,
    cell['q006'] AS q006,
    cell['nu_nota_cn'] AS nu_nota_cn,
    cell['nu_nota_ch'] AS nu_nota_ch,
    cell['nu_nota_lc'] AS nu_nota_lc,
    cell['nu_nota_mt'] AS nu_nota_mt,
    cell['nu_nota_redacao'] AS nu_nota_redacao,
    cell['tp_status_redacao'] AS tp_status_redacao,
    cell['co_municipio_prova'] AS co_municipio_prova,
    cell['no_municipio_prova'] AS no_municipio_prova,
    cell['co_escola'] AS co_escola,
    cell['tx_observacao'] AS tx_observacao,
    file_name AS _source
FROM records
