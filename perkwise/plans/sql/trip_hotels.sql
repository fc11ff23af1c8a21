-- The one hotel stay that stands for each trip.
WITH finite_hotels AS (
    SELECT * EXCLUDE (hotel_per_room_usd),
        if(isfinite(hotel_per_room_usd), hotel_per_room_usd, NULL) AS hotel_price_per_room_night_usd
    FROM hotels
)
SELECT *
FROM finite_hotels
QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY check_in_time DESC NULLS FIRST, hotel_name DESC NULLS FIRST, nights DESC NULLS FIRST,
        rooms DESC NULLS FIRST, check_out_time DESC NULLS FIRST,
        hotel_price_per_room_night_usd DESC NULLS FIRST
) = 1
