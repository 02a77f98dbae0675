WITH delivered AS (
    SELECT 1::BIGINT AS run_number, batch_year, row_id IN (SELECT row_id FROM (${cleaned_candidates})) AS kept
    FROM candidates
    UNION ALL
    SELECT 2, batch_year, row_id IN (SELECT row_id FROM (${cleaned_screened})) FROM screened_candidates
), gate AS (
    SELECT 2 AS run_number, batch_year, bool_and(passed) AS gate_passed,
        coalesce(string_agg(rule_name, ',' ORDER BY rule_name) FILTER (NOT passed), '') AS failed_rules
    FROM (${silver_quality_gate cleaned_candidates=cleaned_screened})
    GROUP BY batch_year
)
SELECT run_number, 'silver' AS layer_name, batch_year, count(*) FILTER (kept) AS row_count,
    round_even(1000 * row_count / count(*), 0) / 10 AS pct_retido, gate_passed, failed_rules
FROM delivered LEFT JOIN gate USING (run_number, batch_year)
GROUP BY run_number, batch_year, gate_passed, failed_rules
UNION ALL BY NAME
SELECT run_number, 'bronze' AS layer_name, batch_year, count(*) AS row_count FROM delivered GROUP BY ALL
UNION ALL BY NAME
SELECT 1 AS run_number, * FROM (${published_counts})
UNION ALL BY NAME
SELECT 2 AS run_number, * FROM (${published_counts cleaned_candidates=passing_candidates})
