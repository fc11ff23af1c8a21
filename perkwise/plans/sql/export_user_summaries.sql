-- The sixteen summary features of each user of the CSV export.
WITH studied AS (SELECT * FROM ($load_session_export) WHERE user_id IS NOT NULL)
SELECT * FROM ($summary_figures)
