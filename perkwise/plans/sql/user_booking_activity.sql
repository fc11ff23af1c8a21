-- The span, months and variety of each active user's tracked bookings.
WITH dated AS (
    SELECT
        *,
        try_cast(booking_date AS DATE) AS reading,
        if(length(booking_date) = 10 AND reading::VARCHAR = booking_date, reading, NULL)
            AS booked_on
    FROM ($tracked_sessions)
)
SELECT
    user_id,
    min(booked_on) AS first_booking,
    max(booked_on) AS last_booking,
    coalesce(last_booking - first_booking, 0) AS days_active,
    count(DISTINCT date_trunc('month', booked_on)) AS bookings_per_month,
    count(DISTINCT country) AS n_unique_countries,
    count(DISTINCT trip_type) AS n_unique_trip_types
FROM dated
GROUP BY user_id
