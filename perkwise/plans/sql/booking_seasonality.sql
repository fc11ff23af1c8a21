-- Booked sessions by weekday, hour and month.
WITH booked AS (SELECT session_start FROM ($active_sessions) WHERE flight_booked OR hotel_booked)
SELECT
    'weekday' AS dimension,
    isodow(session_start)::INT AS slot,
    dayname(session_start) AS slot_name,
    count(*) AS bookings
FROM booked GROUP BY 2, 3
UNION ALL
SELECT 'hour', hour(session_start)::INT, NULL, count(*) FROM booked GROUP BY 2
UNION ALL
SELECT 'month', month(session_start)::INT, monthname(session_start), count(*)
FROM booked GROUP BY 2, 3
