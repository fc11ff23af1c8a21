-- Each export line with its status and, if it loads, its unquoted fields.
WITH judged AS (
    SELECT
        *,
        CASE WHEN coalesce(csv_line, '') = '' OR starts_with(csv_line, 'session_id,') THEN 'skipped'
             WHEN regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",\r\n]*),){41}')
                 THEN 'loaded'
             ELSE 'rejected' END AS status
    FROM export_lines
)
SELECT
    line_id,
    file_name,
    status,
    [
        nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), '')
        FOR raw IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        IF status = 'loaded'
    ] AS fields
FROM judged
