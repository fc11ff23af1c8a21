-- The sessions of active users with their tracking columns, if they have any.
SELECT *
FROM ($active_sessions)
LEFT JOIN (SELECT DISTINCT * FROM session_extras) USING (session_id)
