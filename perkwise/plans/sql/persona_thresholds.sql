-- The quantiles that the persona rules compare with.
SELECT
    quantile_cont(revenue, 0.75) AS revenue_p75,
    quantile_cont(clicks, 0.5) AS clicks_p50,
    quantile_cont(cancel_share, 0.75) AS cancel_share_p75,
    quantile_cont(mean_nights, 0.75) AS nights_p75,
    quantile_cont(hotel_bookings::DOUBLE, 0.5) AS hotel_bookings_p50,
    quantile_cont(bags, 0.75) AS bags_p75,
    quantile_cont(discounts, 0.75) AS discounts_p75
FROM ($persona_measures)
