-- Conversion with and without each kind of discount.
SELECT
    category,
    count(user_id) AS session_count,
    count(*) FILTER (is_booked) AS booked_sessions,
    booked_sessions / nullif(session_count, 0) AS conversion_rate
FROM ($discount_categories)
GROUP BY category
