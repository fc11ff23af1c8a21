-- The users with more than seven session rows after the cut-off.
SELECT user_id, count(*) AS session_rows, count(DISTINCT session_id) AS distinct_sessions
FROM sessions
WHERE user_id IS NOT NULL AND session_start > TIMESTAMP '2023-01-04'
GROUP BY user_id
HAVING count(*) > 7
