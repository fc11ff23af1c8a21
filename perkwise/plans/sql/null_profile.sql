-- The missing values of every base table column that has any.
WITH cells AS (
    UNPIVOT (SELECT COLUMNS(*) IS NULL FROM ($base_sessions))
    ON COLUMNS(*) INTO NAME column_name VALUE is_missing
)
SELECT
    column_name,
    count(*) FILTER (is_missing) AS missing_values,
    count(*) FILTER (NOT is_missing) AS present_values,
    100 * avg(is_missing::INT) AS missing_percent
FROM cells
GROUP BY column_name
HAVING bool_or(is_missing)
