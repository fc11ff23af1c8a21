-- The null-free model features, for the session-level rows named `studied`.
SELECT
    user_id, num_trips, num_flights, num_hotels,
    coalesce(cancellation_rate, 0) AS cancellation_rate,
    coalesce(avg_trip_duration_days, 0) AS avg_trip_duration_days,
    coalesce(multi_booking_rate, 0) AS multi_booking_rate,
    total_flight_spend,
    all_rooms_spend AS total_hotel_spend,
    total_flight_spend + all_rooms_spend AS total_spend,
    coalesce(total_spend / nullif(num_trips, 0), 0) AS avg_spend_per_trip,
    all_rooms_spend / (total_spend + 1e-9) AS hotel_vs_flight_ratio,
    num_sessions,
    coalesce(avg_session_duration, 0) AS avg_session_duration,
    coalesce(avg_clicks_per_session, 0) AS avg_clicks_per_session,
    all_clicks / (num_trips + 1e-9) AS click_to_booking_ratio,
    coalesce(avg_lead_time_days, 0) AS avg_lead_time_days,
    coalesce(lead_time_variability, 0) AS lead_time_variability,
    coalesce(last_trip_recency_days, 9999) AS last_trip_recency_days,
    years AS age,
    (years < 25)::INT AS age_bucket_under_25,
    (years >= 25 AND years < 40)::INT AS age_bucket_25_40,
    (years >= 40 AND years < 60)::INT AS age_bucket_40_60,
    (years >= 60)::INT AS age_bucket_60_plus,
    if(married, 1, 0) AS married,
    if(has_children, 1, 0) AS has_children,
    if(has_children, num_trips, 0) AS family_travel_intensity,
    coalesce(flight_discount_usage_rate, 0) AS flight_discount_usage_rate,
    coalesce(hotel_discount_usage_rate, 0) AS hotel_discount_usage_rate,
    avg_discount_amount
FROM (SELECT *, coalesce(age, 0) AS years FROM ($travel_figures))
