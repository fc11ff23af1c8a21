-- Each active user's mean distance flown, from the straight chord between the two airports.
WITH ends AS (
    SELECT
        user_id,
        radians(if(abs(home_airport_lat) <= 90, home_airport_lat, NULL)) AS lat_a,
        radians(if(abs(home_airport_lon) <= 180, home_airport_lon, NULL)) AS lon_a,
        radians(if(abs(destination_airport_lat) <= 90, destination_airport_lat, NULL)) AS lat_b,
        radians(if(abs(destination_airport_lon) <= 180, destination_airport_lon, NULL)) AS lon_b,
        sqrt(
            pow(cos(lat_a) * cos(lon_a) - cos(lat_b) * cos(lon_b), 2)
            + pow(cos(lat_a) * sin(lon_a) - cos(lat_b) * sin(lon_b), 2)
            + pow(sin(lat_a) - sin(lat_b), 2)
        ) AS chord
    FROM ($base_sessions)
)
SELECT
    user_id,
    count(chord) AS measured_sessions,
    avg(2 * 6371 * asin(if(chord > 2, 1, chord / 2))) AS avg_km_flown
FROM ends
GROUP BY user_id
