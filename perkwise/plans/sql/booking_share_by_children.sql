-- The share of flight-booking sessions, for users with and without children.
SELECT
    has_children,
    count(*) AS session_count,
    count(*) FILTER (flight_booked) / count(*) AS booked_share,
    count(*) FILTER (NOT flight_booked) / count(*) AS not_booked_share
FROM ($base_sessions)
WHERE has_children IS NOT NULL AND flight_booked IS NOT NULL
GROUP BY has_children
