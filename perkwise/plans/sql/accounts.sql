-- The users, without NaN or infinite coordinates.
SELECT * REPLACE (
    if(isfinite(home_airport_lat), home_airport_lat, NULL) AS home_airport_lat,
    if(isfinite(home_airport_lon), home_airport_lon, NULL) AS home_airport_lon
)
FROM users
