-- The headline figures of the sessions named `studied`.
SELECT
    count(*) AS total_sessions,
    count(DISTINCT user_id) AS total_users,
    count(*) FILTER (flight_booked OR hotel_booked) AS booked_sessions,
    booked_sessions / nullif(total_sessions, 0) AS conversion_rate,
    count(*) - count(flight_discount_amount) AS null_flight_amounts,
    count(*) - count(hotel_discount_amount) AS null_hotel_amounts,
    count(*) FILTER (flight_discount AND flight_discount_amount IS NULL)
        AS flight_discounts_without_amount,
    count(*) FILTER (hotel_discount AND hotel_discount_amount IS NULL)
        AS hotel_discounts_without_amount
FROM studied
