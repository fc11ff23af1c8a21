-- The descriptive travel features of each active user.
WITH studied AS ($base_sessions)
SELECT
    user_id, num_trips, num_flights, num_hotels, cancellation_rate, avg_trip_duration_days,
    multi_booking_rate, total_flight_spend,
    one_room_spend AS total_hotel_spend,
    (total_flight_spend + one_room_spend) / nullif(num_trips, 0) AS avg_spend_per_trip,
    one_room_spend / (total_flight_spend + one_room_spend + 1e-6) AS hotel_vs_flight_ratio,
    num_sessions, avg_session_duration, avg_clicks_per_session,
    all_clicks / (num_trips + 1e-6) AS click_to_booking_ratio,
    avg_lead_time_days, lead_time_variability, last_trip_recency_days, age, married, has_children,
    flight_discount_usage_rate, hotel_discount_usage_rate, avg_discount_amount
FROM ($travel_figures)
