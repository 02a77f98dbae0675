WITH files AS (
    SELECT *, string_split(lower(header_line), field_sep) AS present, ${exam_column_names} AS needed FROM csv_files
), counts AS (
    SELECT file_id, count(*) AS lines, count(*) FILTER (is_record) AS records FROM (${csv_fields}) GROUP BY file_id
)
SELECT file_name, batch_year, coalesce(lines, 0) AS line_count, coalesce(records, 0) AS record_count,
    line_count - record_count AS bad_line_count,
    array_to_string(list_sort([name FOR name IN needed IF NOT list_contains(present, name)]), ',') AS missing_columns,
    array_to_string(list_sort([name FOR name IN present IF NOT list_contains(needed, name)]), ',') AS extra_columns,
    list_has_all(present, needed) AS is_usable
FROM files LEFT JOIN counts USING (file_id)
