-- The number of sessions or trips that fail each check.
SELECT 'null_user' AS check_name, count(DISTINCT session_id) AS violations
FROM sessions WHERE user_id IS NULL
UNION ALL
SELECT 'unknown_user', count(DISTINCT session_id)
FROM sessions ANTI JOIN users USING (user_id) WHERE user_id IS NOT NULL
UNION ALL
SELECT 'ends_before_start', count(DISTINCT session_id)
FROM sessions WHERE session_end < session_start
UNION ALL
SELECT 'missing_flight', count(DISTINCT session_id)
FROM sessions ANTI JOIN flights USING (trip_id) WHERE flight_booked
UNION ALL
SELECT 'missing_hotel', count(DISTINCT session_id)
FROM sessions ANTI JOIN hotels USING (trip_id) WHERE hotel_booked
UNION ALL
SELECT 'flight_without_session', count(DISTINCT trip_id)
FROM flights ANTI JOIN sessions USING (trip_id)
UNION ALL
SELECT 'hotel_without_session', count(DISTINCT trip_id)
FROM hotels ANTI JOIN sessions USING (trip_id)
UNION ALL
SELECT 'several_flights', count(*) FROM (SELECT 1 FROM flights GROUP BY trip_id HAVING count(*) > 1)
UNION ALL
SELECT 'several_hotels', count(*) FROM (SELECT 1 FROM hotels GROUP BY trip_id HAVING count(*) > 1)
