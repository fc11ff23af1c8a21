-- Sessions by age and flight booking.
SELECT
    floor((DATE '2024-08-01' - birthdate) / 365)::INT AS age,
    flight_booked,
    count(*) AS session_count
FROM ($base_sessions)
WHERE birthdate IS NOT NULL AND flight_booked IS NOT NULL
GROUP BY ALL
