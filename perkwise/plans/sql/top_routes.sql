-- The ten most flown routes.
SELECT
    row_number() OVER (ORDER BY count(*) DESC, route)::INT AS place,
    route,
    count(*) AS session_count
FROM (SELECT origin_airport || ' -> ' || destination_airport AS route FROM ($base_sessions))
WHERE route IS NOT NULL
GROUP BY route
QUALIFY place <= 10
