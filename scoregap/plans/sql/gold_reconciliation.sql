SELECT coalesce(s.gold_table, e.gold_table) AS gold_table, coalesce(s.row_key, e.row_key) AS row_key,
    coalesce(s.measure_name, e.measure_name) AS measure_name,
    s.measure_value AS stored_value, e.measure_value AS expected_value,
    CASE WHEN s.gold_table IS NULL THEN 'missing' WHEN e.gold_table IS NULL THEN 'left_over'
         WHEN stored_value IS NOT DISTINCT FROM expected_value THEN 'current' ELSE 'stale' END AS cell_state
FROM (${end_to_end_run}) AS s
FULL JOIN (${end_to_end_run cleaned_candidates=merged_candidates}) AS e
    ON s.gold_table = e.gold_table AND s.row_key IS NOT DISTINCT FROM e.row_key AND s.measure_name = e.measure_name
