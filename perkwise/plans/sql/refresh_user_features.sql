-- The model features, with the merged sessions in place of the stored ones.
WITH merged AS ($merge_session_feed)
SELECT * FROM (WITH sessions AS (SELECT * FROM merged) SELECT * FROM ($user_model_features))
