-- The model features of each active user.
WITH studied AS ($base_sessions)
SELECT * FROM ($model_figures)
