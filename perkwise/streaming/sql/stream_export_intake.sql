-- The quality tally of each export file.
WITH parsed AS (
    SELECT line_id, count(*) FILTER (is_parsed) AS parsed_fields
    FROM (SELECT line_id, COLUMNS(* EXCLUDE (line_id)) IS NOT NULL FROM ($load_session_export))
        UNPIVOT (is_parsed FOR column_name IN (COLUMNS(* EXCLUDE (line_id))))
    GROUP BY line_id
)
SELECT
    file_name,
    count(*) FILTER (status = 'loaded') AS loaded_rows,
    count(*) FILTER (status = 'rejected') AS rejected_lines,
    count(*) FILTER (status = 'skipped') AS skipped_lines,
    coalesce(sum(list_count(fields) - parsed_fields), 0)::BIGINT AS unparsable_fields
FROM ($judged_export_lines) LEFT JOIN parsed USING (line_id)
GROUP BY file_name
