-- The sessions with a trip, by whether they cancel it.
SELECT if(cancellation, 'cancelled', 'not_cancelled') AS trip_status, *
FROM ($base_sessions)
WHERE trip_id IS NOT NULL AND cancellation IS NOT NULL
