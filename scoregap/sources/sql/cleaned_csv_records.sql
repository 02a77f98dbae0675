-- Silver of the archived files that have all exam columns.
WITH raw AS (SELECT * FROM (${csv_records}) WHERE file_is_usable)
${silver_rows}
