-- The headline figures of the base table.
WITH studied AS ($active_sessions)
SELECT * FROM ($headline_figures)
