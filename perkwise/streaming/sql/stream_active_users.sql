-- Each active user, with the start of their eighth session row.
SELECT
    user_id,
    count(*) AS session_rows,
    list(session_start ORDER BY session_start)[8] AS activated_at,
    max(session_start) AS last_session
FROM sessions
WHERE user_id IS NOT NULL AND session_start > TIMESTAMP '2023-01-04'
GROUP BY user_id
HAVING count(*) > 7
