-- The sixteen summary features of each user of the numbered lines named `studied`.
SELECT
    user_id,
    coalesce(floor((DATE '2024-08-01' - arg_min(birthdate, line_id)) / 365), 0)::INT AS age,
    coalesce(avg(page_clicks), 0) AS avg_clicks,
    count(*) FILTER (cancellation) AS total_cancellation,
    if(bool_or(gender = 'M'), 1, 0) AS gender,
    if(max(married), 1, 0) AS married,
    coalesce(avg((epoch_us(session_end) - epoch_us(session_start)) / 60e6), 0)
        AS session_duration_min,
    coalesce(avg(flight_discount::INT), 0) AS avg_flight_discount,
    count(*) FILTER (flight_discount) AS total_flight_discount,
    coalesce(avg(hotel_discount::INT), 0) AS avg_hotel_discount,
    count(*) FILTER (hotel_discount) AS total_hotel_discount,
    count(*) AS total_sessions,
    count(*) FILTER (flight_booked) AS total_flights_booked,
    count(*) FILTER (hotel_booked) AS total_hotels_booked,
    coalesce(avg(base_fare_usd), 0) AS avg_flight_fare_usd,
    coalesce(sum(base_fare_usd), 0) AS total_flight_fare_usd,
    count(DISTINCT destination) AS n_unique_destinations
FROM studied
GROUP BY user_id
