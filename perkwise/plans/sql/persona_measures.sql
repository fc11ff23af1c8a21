-- What the persona rules look at, per active user.
SELECT
    user_id,
    round(sum(
        coalesce(base_fare_usd, 0) + coalesce(hotel_price_per_room_night_usd * nights * rooms, 0)
    ), 8) AS revenue,
    avg(page_clicks) AS clicks,
    coalesce(count(*) FILTER (cancellation) / nullif(count(DISTINCT trip_id), 0), 0)
        AS cancel_share,
    avg(nights) AS mean_nights,
    count(*) FILTER (hotel_booked) AS hotel_bookings,
    bool_or(has_children) AS is_parent,
    avg(checked_bags) AS bags,
    (count(*) FILTER (flight_discount) + count(*) FILTER (hotel_discount)) / count(*) AS discounts
FROM ($base_sessions)
GROUP BY user_id
