-- The booking sessions, by what they book.
SELECT
    CASE WHEN NOT hotel_booked THEN 'flight_only'
         WHEN NOT flight_booked THEN 'hotel_only'
         ELSE 'both_booked' END AS group_name,
    *
FROM ($base_sessions)
WHERE flight_booked::INT + hotel_booked::INT > 0
