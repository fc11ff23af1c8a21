-- Each session once per discount category that covers it.
SELECT *
FROM (
    SELECT
        user_id,
        flight_booked OR hotel_booked AS is_booked,
        unnest([
            CASE flight_discount WHEN true THEN 'Flight Discount'
                                 WHEN false THEN 'Flight No Discount' END,
            CASE hotel_discount WHEN true THEN 'Hotel Discount'
                                WHEN false THEN 'Hotel No Discount' END
        ]) AS category
    FROM ($active_sessions)
)
RIGHT JOIN (
    VALUES ('Flight Discount'), ('Flight No Discount'), ('Hotel Discount'), ('Hotel No Discount')
) AS categories (category) USING (category)
