-- The sessions of active users per calendar day.
SELECT session_start::DATE AS session_date, count(*) AS session_count
FROM ($active_sessions)
GROUP BY ALL
