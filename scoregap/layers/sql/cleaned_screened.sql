-- Silver of the screened delivery.
WITH raw AS (SELECT * FROM screened_candidates)
${silver_rows}
