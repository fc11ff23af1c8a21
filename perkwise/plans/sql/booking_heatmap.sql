-- Booked sessions as a table of weekday by hour.
WITH booked AS (
    SELECT isodow(session_start) AS weekday, histogram(hour(session_start)) AS hours
    FROM ($active_sessions)
    WHERE flight_booked OR hotel_booked
    GROUP BY weekday
)
SELECT
    weekday::INT AS weekday_number,
    dayname(make_date(2024, 1, weekday)) AS weekday_name,
    hours[0] AS h00, hours[1] AS h01, hours[2] AS h02, hours[3] AS h03,
    hours[4] AS h04, hours[5] AS h05, hours[6] AS h06, hours[7] AS h07,
    hours[8] AS h08, hours[9] AS h09, hours[10] AS h10, hours[11] AS h11,
    hours[12] AS h12, hours[13] AS h13, hours[14] AS h14, hours[15] AS h15,
    hours[16] AS h16, hours[17] AS h17, hours[18] AS h18, hours[19] AS h19,
    hours[20] AS h20, hours[21] AS h21, hours[22] AS h22, hours[23] AS h23
FROM range(1, 8) AS weekdays (weekday)
LEFT JOIN booked USING (weekday)
