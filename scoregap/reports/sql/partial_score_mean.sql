WITH scores AS (
    SELECT row_id,
        [
            score FOR score IN [nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt, nu_nota_redacao] IF isfinite(score)
        ] AS present
    FROM typed_candidates
)
SELECT row_id, len(present) AS scores_present, list_avg(present) AS nota_media FROM scores
