-- Sessions and flight bookings per month.
SELECT
    date_trunc('month', session_start)::DATE AS month_start,
    count(*) AS session_count,
    count(*) FILTER (flight_booked) AS flight_bookings
FROM ($active_sessions)
GROUP BY ALL
