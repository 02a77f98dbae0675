WITH scores AS (
    SELECT row_id,
        [nullif(score, 'nan') FOR score IN [nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_mt, nu_nota_redacao]] AS given
    FROM typed_candidates
), limited AS (
    SELECT *,
        [if(score IS NULL, NULL, round_even(least(greatest(score, 0), 1000) * 10, 0) / 10) FOR score IN given] AS kept
    FROM scores
)
SELECT row_id, kept[1] AS nu_nota_cn, kept[2] AS nu_nota_ch, kept[3] AS nu_nota_lc, kept[4] AS nu_nota_mt,
    kept[5] AS nu_nota_redacao, len([score FOR score IN given IF score < 0 OR score > 1000]) AS clipped_scores
FROM limited
