-- Each usable delivery once, with its user, flight and hotel.
WITH sessions AS (SELECT * FROM session_feed WHERE session_id IS NOT NULL)
SELECT *
FROM ($distinct_sessions)
LEFT JOIN ($accounts) USING (user_id)
LEFT JOIN ($trip_flights) USING (trip_id)
LEFT JOIN ($trip_hotels) USING (trip_id)
