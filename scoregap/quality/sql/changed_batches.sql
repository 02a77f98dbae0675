-- The state of each batch, found by comparing the rows themselves instead of fingerprints.
WITH deliveries AS (
    SELECT *, false AS is_new FROM candidates UNION ALL SELECT *, true FROM candidate_reissues
), contents AS (
    SELECT batch_year, count(*) FILTER (NOT is_new) AS old_copies, count(*) FILTER (is_new) AS new_copies
    FROM deliveries
    GROUP BY batch_year, nu_inscricao, nu_ano, sg_uf_prova, tp_escola, q006,
        nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt, nu_nota_redacao, tp_status_redacao
)
SELECT batch_year, sum(old_copies)::BIGINT AS old_rows, sum(new_copies)::BIGINT AS new_rows,
    CASE WHEN old_rows = 0 THEN 'new'
         WHEN new_rows = 0 THEN 'not_resent'
         WHEN bool_and(old_copies = new_copies) THEN 'unchanged'
         ELSE 'changed' END AS batch_state
FROM contents
GROUP BY batch_year
