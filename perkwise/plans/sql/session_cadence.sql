-- How recently and how regularly each active user visits.
SELECT
    user_id,
    count(*) AS sessions_count,
    min(session_start) AS first_session,
    max(session_start) AS last_session,
    floor((epoch_us(max(max(session_end)) OVER ()) - epoch_us(last_session)) / 86400e6)::BIGINT
        AS days_since_last_session,
    floor((epoch_us(last_session) - epoch_us(first_session)) / 86400e6)::BIGINT AS active_span_days,
    active_span_days / nullif(sessions_count - 1, 0) AS avg_days_between_sessions
FROM ($active_sessions)
GROUP BY user_id
