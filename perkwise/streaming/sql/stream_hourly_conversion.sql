-- Sessions, bookings and conversion per hour, over the newest version of each fed session.
SELECT
    date_trunc('hour', session_start) AS hour_start,
    count(*) AS session_count,
    count(*) FILTER (flight_booked OR hotel_booked) AS booked_sessions,
    count(*) FILTER (cancellation) AS cancellations,
    booked_sessions / session_count AS conversion_rate
FROM ($newest_deliveries)
WHERE session_start IS NOT NULL
GROUP BY hour_start
