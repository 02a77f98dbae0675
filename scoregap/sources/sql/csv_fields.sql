-- Every archived line with its fields, its file's column names, and whether it is a record.
WITH lines AS (
    SELECT *,
        string_split(lower(header_line), field_sep) AS names,
        regexp_extract_all(line_text || field_sep, '((?:"[^"]*"|[^"' || field_sep || '])*)' || field_sep, 1) AS fields
    FROM csv_lines JOIN csv_files USING (file_id)
)
SELECT *, line_text <> '' AND len(string_split(line_text, '"')) % 2 = 1 AND len(fields) = len(names) AS is_record
FROM lines
