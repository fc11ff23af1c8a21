-- Each active user's persona and perk under the quantiles named `thresholds`.
WITH ruled AS (
    SELECT
        user_id,
        CASE WHEN revenue > revenue_p75 AND clicks > clicks_p50 THEN 1
             WHEN cancel_share > cancel_share_p75 THEN 2
             WHEN mean_nights > nights_p75 AND hotel_bookings >= hotel_bookings_p50 THEN 3
             WHEN is_parent OR bags > bags_p75 THEN 4
             WHEN discounts > discounts_p75 THEN 5
             ELSE 6 END AS priority
    FROM ($persona_measures), thresholds
)
SELECT * FROM ruled JOIN ($persona_catalogue) USING (priority)
