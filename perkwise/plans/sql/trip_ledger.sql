-- One row per user and trip, with its booking, its cancellation and its value.
SELECT *, if(cancelled_at IS NULL, trip_value_usd, 0) AS kept_value_usd
FROM (
    SELECT
        user_id,
        trip_id,
        count(*) AS session_count,
        min(session_start) FILTER (NOT coalesce(cancellation, false)) AS booked_at,
        min(session_start) FILTER (cancellation) AS cancelled_at,
        coalesce(bool_or(flight_booked), false) AS has_flight,
        coalesce(bool_or(hotel_booked), false) AS has_hotel,
        coalesce(max(base_fare_usd), 0)
            + coalesce(max(hotel_price_per_room_night_usd * nights * rooms), 0) AS trip_value_usd
    FROM ($base_sessions)
    WHERE trip_id IS NOT NULL
    GROUP BY user_id, trip_id
)
