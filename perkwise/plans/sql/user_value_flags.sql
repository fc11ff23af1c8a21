-- Whether each active user's revenue and sessions lie above a quantile of all.
WITH totals AS (
    SELECT
        user_id,
        count(*) AS sessions_count,
        round(sum(
            coalesce(base_fare_usd, 0)
            + coalesce(hotel_price_per_room_night_usd * nights * rooms, 0)
        ), 8) AS total_revenue_usd
    FROM ($base_sessions)
    GROUP BY user_id
)
SELECT
    *,
    quantile_cont(total_revenue_usd, 0.9) OVER () AS revenue_p90,
    quantile_cont(sessions_count::DOUBLE, 0.75) OVER () AS sessions_p75,
    (total_revenue_usd > round(revenue_p90, 10))::INT AS high_value_flag,
    (sessions_count > sessions_p75)::INT AS frequent_flag
FROM totals
