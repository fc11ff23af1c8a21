-- A summary of every column of the user profiles.
WITH profiles AS (
    SELECT users.* EXCLUDE (user_id)
    FROM (VALUES (1)) AS always_a_row LEFT JOIN ($user_profile_features) AS users ON true
),
numbers AS (
    SELECT COLUMNS(* EXCLUDE (top_destination, age_group, first_session, last_session))::DOUBLE
    FROM profiles
),
counted_texts AS (
    SELECT column_name, value, count(value) AS n
    FROM (SELECT top_destination, age_group FROM profiles)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, value
)
SELECT
    column_name,
    sum(n)::BIGINT AS non_null_count,
    count(value) AS distinct_count,
    first(value ORDER BY n DESC, value) AS top_value,
    nullif(max(n), 0) AS top_count
FROM counted_texts
GROUP BY column_name
UNION ALL BY NAME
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
UNION ALL BY NAME
SELECT 'first_session' AS column_name, count(first_session) AS non_null_count FROM profiles
UNION ALL BY NAME
SELECT 'last_session' AS column_name, count(last_session) AS non_null_count FROM profiles
