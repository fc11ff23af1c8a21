-- The sums, means and rates of the marketing profile, over the sessions named `studied`.
WITH base AS (
    SELECT
        *,
        (epoch_us(session_end) - epoch_us(session_start)) / 60e6 AS minutes,
        hotel_price_per_room_night_usd AS price,
        price * coalesce(nights, 0) * coalesce(rooms, 0) AS hotel_spend,
        count(destination) OVER (PARTITION BY user_id, destination) AS visits
    FROM studied
)
SELECT
    user_id,
    count(DISTINCT session_id) AS sessions_count,
    count(*) FILTER (flight_booked) AS flight_booked_sum,
    count(*) FILTER (hotel_booked) AS hotel_booked_sum,
    count(*) FILTER (flight_discount) AS flight_discount_sum,
    count(*) FILTER (hotel_discount) AS hotel_discount_sum,
    avg(minutes) AS session_duration_min_mean,
    coalesce(sum(minutes), 0) AS session_duration_min_sum,
    avg(flight_discount_amount) AS flight_discount_amount_mean,
    coalesce(sum(flight_discount_amount), 0) AS flight_discount_amount_sum,
    avg(hotel_discount_amount) AS hotel_discount_amount_mean,
    coalesce(sum(hotel_discount_amount), 0) AS hotel_discount_amount_sum,
    avg(base_fare_usd) AS flight_fare_usd_mean,
    coalesce(sum(base_fare_usd), 0) AS flight_fare_usd_sum,
    avg(price) AS hotel_price_per_room_night_usd_mean,
    coalesce(sum(price), 0) AS hotel_price_per_room_night_usd_sum,
    avg(hotel_spend) AS hotel_total_spend_usd_mean,
    coalesce(sum(hotel_spend), 0) AS hotel_total_spend_usd_sum,
    avg(nights) AS nights_mean,
    coalesce(sum(nights), 0)::BIGINT AS nights_sum,
    avg(rooms) AS rooms_mean,
    coalesce(sum(rooms), 0)::BIGINT AS rooms_sum,
    flight_fare_usd_mean AS base_fare_usd_mean,
    flight_fare_usd_sum AS base_fare_usd_sum,
    count(*) FILTER (cancellation) AS cancellation_sum,
    flight_booked_sum + hotel_booked_sum AS booking_count,
    booking_count / nullif(sessions_count, 0) AS booking_rate,
    (flight_discount_sum + hotel_discount_sum) / nullif(sessions_count, 0) AS discount_usage_rate,
    base_fare_usd_sum + hotel_total_spend_usd_sum AS total_revenue_usd,
    count(DISTINCT destination) AS unique_destinations_count,
    first(destination ORDER BY visits DESC, destination) AS top_destination
FROM base
GROUP BY user_id
