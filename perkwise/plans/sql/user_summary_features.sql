-- The sixteen summary features of each active user.
WITH studied AS (SELECT *, 0 AS line_id FROM ($base_sessions))
SELECT * FROM ($summary_figures)
