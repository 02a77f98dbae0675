SELECT ano, tipo_escola, subject,
    CASE WHEN score = 1000 THEN 980 WHEN score >= 0 AND score < 1000 THEN 20 * floor(score / 20) END::BIGINT
        AS bin_start,
    count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY ano, tipo_escola, subject) AS pct_of_group
FROM (${subject_scores})
GROUP BY ano, tipo_escola, subject, bin_start
