-- Each recent session of an active user, with its user, flight and hotel.
SELECT *
FROM ($active_sessions)
LEFT JOIN ($accounts) USING (user_id)
LEFT JOIN ($trip_flights) USING (trip_id)
LEFT JOIN ($trip_hotels) USING (trip_id)
