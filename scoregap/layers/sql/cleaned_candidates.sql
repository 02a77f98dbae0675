-- Silver of the first delivery.
WITH raw AS (SELECT * FROM candidates)
${silver_rows}
