-- Statistics of page clicks, with and without a flight booking.
SELECT
    flight_booked,
    count(*) AS session_count,
    avg(clicks) AS mean_value,
    stddev_samp(clicks) AS std_value,
    min(clicks) AS min_value,
    quantile_cont(clicks, 0.25) AS p25,
    quantile_cont(clicks, 0.5) AS p50,
    quantile_cont(clicks, 0.75) AS p75,
    max(clicks) AS max_value
FROM (SELECT flight_booked, page_clicks::DOUBLE AS clicks FROM ($active_sessions))
WHERE flight_booked IS NOT NULL AND clicks IS NOT NULL
GROUP BY flight_booked
