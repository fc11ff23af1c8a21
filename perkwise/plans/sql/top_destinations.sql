-- The ten most frequent destinations, over all sessions and over those with a departure.
WITH flown AS (SELECT * FROM ($base_sessions) WHERE destination IS NOT NULL),
entries AS (
    SELECT 'all' AS ranking, destination FROM flown
    UNION ALL
    SELECT 'departed', destination FROM flown WHERE departure_time IS NOT NULL
)
SELECT
    ranking,
    row_number() OVER (PARTITION BY ranking ORDER BY count(*) DESC, destination)::INT AS place,
    destination,
    count(*) AS session_count
FROM entries
GROUP BY ranking, destination
QUALIFY place <= 10
