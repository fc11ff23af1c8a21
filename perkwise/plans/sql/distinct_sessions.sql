-- Each session once, without NaN or infinite amounts.
SELECT DISTINCT * REPLACE (
    if(isfinite(flight_discount_amount), flight_discount_amount, NULL) AS flight_discount_amount,
    if(isfinite(hotel_discount_amount), hotel_discount_amount, NULL) AS hotel_discount_amount
)
FROM sessions
