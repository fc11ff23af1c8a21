-- The five leading home cities for each of the three top destinations.
SELECT
    place AS destination_place,
    destination,
    row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, home_city)::INT AS city_place,
    home_city,
    count(*) AS session_count
FROM ($base_sessions)
JOIN ($top_destinations) USING (destination)
WHERE ranking = 'departed' AND place <= 3 AND departure_time IS NOT NULL AND home_city IS NOT NULL
GROUP BY place, destination, home_city
QUALIFY city_place <= 5
