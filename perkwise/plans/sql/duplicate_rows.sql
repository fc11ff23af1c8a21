-- The fully repeated rows of each source.
WITH copies AS (
    SELECT 'sessions' AS source_name, n FROM (SELECT *, count(*) AS n FROM sessions GROUP BY ALL)
    UNION ALL
    SELECT 'users', n FROM (SELECT *, count(*) AS n FROM users GROUP BY ALL)
    UNION ALL
    SELECT 'flights', n FROM (SELECT *, count(*) AS n FROM flights GROUP BY ALL)
    UNION ALL
    SELECT 'hotels', n FROM (SELECT *, count(*) AS n FROM hotels GROUP BY ALL)
    UNION ALL
    SELECT 'export', n
    FROM (SELECT * EXCLUDE (line_id), count(*) AS n FROM ($load_session_export) GROUP BY ALL)
)
SELECT
    source_name,
    coalesce(sum(n), 0)::BIGINT AS total_rows,
    coalesce(sum(n - 1), 0)::BIGINT AS duplicate_rows
FROM (VALUES ('sessions'), ('users'), ('flights'), ('hotels'), ('export')) AS sources (source_name)
LEFT JOIN copies USING (source_name)
GROUP BY source_name
