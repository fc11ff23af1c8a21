-- What the travel and the model features share, for the session-level rows named `studied`.
WITH measured AS (
    SELECT
        *,
        floor((epoch_us(check_out_time) - epoch_us(check_in_time)) / 86400e6) AS stay,
        floor((epoch_us(departure_time) - epoch_us(session_start)) / 86400e6) AS lead_days,
        bool_or(flight_booked) OVER trip AND bool_or(hotel_booked) OVER trip AS is_combined,
        max(check_out_time) OVER () AS horizon
    FROM studied
    WINDOW trip AS (PARTITION BY user_id, trip_id)
)
SELECT
    user_id,
    count(DISTINCT trip_id) AS num_trips,
    count(*) FILTER (flight_booked) AS num_flights,
    count(*) FILTER (hotel_booked) AS num_hotels,
    avg(cancellation::INT) AS cancellation_rate,
    avg(stay) AS avg_trip_duration_days,
    count(DISTINCT trip_id) FILTER (is_combined) / nullif(num_trips, 0) AS multi_booking_rate,
    coalesce(sum(flight_discount_amount), 0) AS total_flight_spend,
    coalesce(sum(hotel_price_per_room_night_usd * stay), 0) AS one_room_spend,
    coalesce(sum(hotel_price_per_room_night_usd * stay * rooms), 0) AS all_rooms_spend,
    count(DISTINCT session_id) AS num_sessions,
    avg((epoch_us(session_end) - epoch_us(session_start)) / 60e6) AS avg_session_duration,
    avg(page_clicks) AS avg_clicks_per_session,
    coalesce(sum(page_clicks), 0) AS all_clicks,
    avg(lead_days) AS avg_lead_time_days,
    stddev_samp(lead_days) AS lead_time_variability,
    floor((epoch_us(max(horizon)) - epoch_us(max(check_out_time))) / 86400e6)::BIGINT
        AS last_trip_recency_days,
    avg(DATE '2024-08-01' - birthdate) / 365.25 AS age,
    bool_or(married) AS married,
    bool_or(has_children) AS has_children,
    avg(flight_discount::INT) AS flight_discount_usage_rate,
    avg(hotel_discount::INT) AS hotel_discount_usage_rate,
    avg(coalesce(flight_discount_amount, 0) + coalesce(hotel_discount_amount, 0))
        AS avg_discount_amount
FROM measured
WHERE user_id IS NOT NULL
GROUP BY user_id
