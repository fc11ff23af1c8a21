-- The personas after the feed, under the thresholds from before it.
WITH thresholds AS ($persona_thresholds),
merged AS ($merge_session_feed)
SELECT * FROM (WITH sessions AS (SELECT * FROM merged) SELECT * FROM ($persona_rules))
