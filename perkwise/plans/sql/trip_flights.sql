-- The one flight that stands for each trip.
WITH finite_flights AS (
    SELECT * REPLACE (
        if(isfinite(destination_airport_lat), destination_airport_lat, NULL)
            AS destination_airport_lat,
        if(isfinite(destination_airport_lon), destination_airport_lon, NULL)
            AS destination_airport_lon,
        if(isfinite(base_fare_usd), base_fare_usd, NULL) AS base_fare_usd
    )
    FROM flights
)
SELECT *
FROM finite_flights
QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY departure_time DESC NULLS FIRST, origin_airport DESC NULLS FIRST,
        destination DESC NULLS FIRST, destination_airport DESC NULLS FIRST, seats DESC NULLS FIRST,
        return_flight_booked DESC NULLS FIRST, return_time DESC NULLS FIRST,
        checked_bags DESC NULLS FIRST, trip_airline DESC NULLS FIRST,
        destination_airport_lat DESC NULLS FIRST, destination_airport_lon DESC NULLS FIRST,
        base_fare_usd DESC NULLS FIRST
) = 1
