-- The model features of all users, as if nothing were known of accounts, flights and hotels.
WITH studied AS (
    SELECT
        *,
        NULL::DATE AS birthdate,
        NULL::BOOLEAN AS married,
        NULL::BOOLEAN AS has_children,
        NULL::TIMESTAMP AS departure_time,
        NULL::TIMESTAMP AS check_in_time,
        NULL::TIMESTAMP AS check_out_time,
        NULL::INT AS rooms,
        NULL::DOUBLE AS hotel_price_per_room_night_usd
    FROM ($distinct_sessions)
)
SELECT * EXCLUDE (avg_trip_duration_days) FROM ($model_figures)
