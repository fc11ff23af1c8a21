-- The ten destinations with the highest mean fare.
SELECT
    row_number() OVER (ORDER BY round(avg(base_fare_usd), 9) DESC, destination)::INT AS place,
    destination,
    avg(base_fare_usd) AS avg_fare_usd,
    count(*) AS fare_count
FROM ($base_sessions)
WHERE destination IS NOT NULL AND base_fare_usd IS NOT NULL
GROUP BY destination
QUALIFY place <= 10
