-- The headline figures of the CSV export, with its repeated and its undated rows.
WITH studied AS (SELECT * EXCLUDE (line_id) FROM ($load_session_export))
SELECT
    *,
    total_sessions - (SELECT count(*) FROM (SELECT DISTINCT * FROM studied)) AS duplicate_rows,
    (SELECT count(*) - count(session_start) FROM studied) AS undated_sessions
FROM ($headline_figures)
