SELECT nu_inscricao, count(*) AS row_count, count(DISTINCT batch_year) AS batch_count,
    count(DISTINCT [nu_ano, sg_uf_prova, tp_escola, q006, nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt,
                    nu_nota_redacao, tp_status_redacao]) AS version_count,
    min(row_id) AS first_row_id
FROM candidates
WHERE nu_inscricao IS NOT NULL
GROUP BY nu_inscricao
HAVING count(*) > 1
