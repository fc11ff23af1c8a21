-- The model features of each user of the CSV export.
WITH studied AS ($load_session_export)
SELECT * FROM ($model_figures)
