-- Exact statistics of the base table's numeric columns.
WITH numbers AS (
    SELECT COLUMNS('_amount|_lat|_lon|_usd|page_clicks|seats|checked_bags|^nights|^rooms')::DOUBLE
    FROM (VALUES (1)) AS always_a_row LEFT JOIN ($base_sessions) ON true
)
SELECT
    column_name,
    count(value) AS non_null_count,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
