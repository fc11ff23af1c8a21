-- Departures per month to the five top destinations.
WITH kept AS (
    SELECT destination FROM ($top_destinations) WHERE ranking = 'departed' AND place <= 5
),
cells AS (
    SELECT month(departure_time)::INT AS month_number, destination, count(*) AS flown
    FROM ($base_sessions) JOIN kept USING (destination)
    GROUP BY ALL
)
SELECT
    month_number,
    month_name,
    destination,
    if(count(flown) OVER (PARTITION BY month_number) > 0, coalesce(flown, 0), NULL) AS departures
FROM (SELECT * FROM ($calendar_months), kept)
LEFT JOIN cells USING (month_number, destination)
