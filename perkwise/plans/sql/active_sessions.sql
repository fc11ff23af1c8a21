-- The session columns of the base table.
SELECT *
FROM ($distinct_sessions)
WHERE session_start > TIMESTAMP '2023-01-04' AND user_id IN (SELECT user_id FROM ($active_users))
