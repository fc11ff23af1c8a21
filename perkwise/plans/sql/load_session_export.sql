-- The typed values of every well-formed export line.
WITH readings AS (
    SELECT
        line_id,
        fields AS texts,
        [CASE lower(f) WHEN 'true' THEN true WHEN 'false' THEN false END FOR f IN fields] AS flags,
        [
            if(regexp_full_match(f, '[+-]?[0-9]+(\.0)?'), split_part(f, '.', 1), NULL)
            FOR f IN fields
        ] AS digits,
        [
            if(regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(f AS DOUBLE)), try_cast(f AS DOUBLE), NULL)
            FOR f IN fields
        ] AS numbers,
        [
            if(length(f) = 10 AND try_cast(f AS DATE)::VARCHAR = f, try_cast(f AS DATE), NULL)
            FOR f IN fields
        ] AS dates,
        [
            if(length(f) = 19 AND try_cast(f AS TIMESTAMP)::VARCHAR = f,
                try_cast(f AS TIMESTAMP), NULL)
            FOR f IN fields
        ] AS times,
        if(fields[5] >= '0001' AND regexp_full_match(
            fields[5], '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?'
        ), try_cast(fields[5] AS TIMESTAMP), NULL) AS session_end
    FROM ($judged_export_lines)
    WHERE status = 'loaded'
)
SELECT
    line_id,
    texts[1] AS session_id,
    try_cast(digits[2] AS BIGINT) AS user_id,
    texts[3] AS trip_id,
    times[4] AS session_start,
    session_end,
    flags[6] AS flight_discount,
    flags[7] AS hotel_discount,
    numbers[8] AS flight_discount_amount,
    numbers[9] AS hotel_discount_amount,
    flags[10] AS flight_booked,
    flags[11] AS hotel_booked,
    try_cast(digits[12] AS INT) AS page_clicks,
    flags[13] AS cancellation,
    dates[14] AS birthdate,
    texts[15] AS gender,
    flags[16] AS married,
    flags[17] AS has_children,
    texts[18] AS home_country,
    texts[19] AS home_city,
    texts[20] AS home_airport,
    numbers[21] AS home_airport_lat,
    numbers[22] AS home_airport_lon,
    dates[23] AS sign_up_date,
    texts[24] AS origin_airport,
    texts[25] AS destination,
    texts[26] AS destination_airport,
    try_cast(digits[27] AS INT) AS seats,
    flags[28] AS return_flight_booked,
    times[29] AS departure_time,
    times[30] AS return_time,
    try_cast(digits[31] AS INT) AS checked_bags,
    texts[32] AS trip_airline,
    numbers[33] AS destination_airport_lat,
    numbers[34] AS destination_airport_lon,
    numbers[35] AS base_fare_usd,
    texts[36] AS hotel_name,
    try_cast(digits[37] AS INT) AS nights,
    try_cast(digits[38] AS INT) AS rooms,
    times[39] AS check_in_time,
    times[40] AS check_out_time,
    numbers[41] AS hotel_price_per_room_night_usd
FROM readings
