-- Counts and the most frequent value of the base table's text columns.
WITH texts AS (
    SELECT
        session_id, trip_id, gender, home_country, home_city, home_airport, origin_airport,
        destination, destination_airport, trip_airline, hotel_name
    FROM (VALUES (1)) AS always_a_row LEFT JOIN ($base_sessions) ON true
),
counted AS (
    SELECT column_name, value, count(value) AS n
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, value
)
SELECT
    column_name,
    sum(n)::BIGINT AS non_null_count,
    count(value) AS distinct_count,
    first(value ORDER BY n DESC, value) AS top_value,
    nullif(max(n), 0) AS top_count
FROM counted
GROUP BY column_name
