-- Clicks and duration of the sessions that book nothing.
SELECT
    session_id,
    page_clicks,
    (epoch_us(session_end) - epoch_us(session_start)) / 60e6 AS session_duration_min
FROM ($active_sessions)
WHERE NOT flight_booked AND NOT hotel_booked
