-- Whole days from session to departure in 10 equal-width bins.
WITH leads AS (
    SELECT floor((epoch_us(departure_time) - epoch_us(session_start)) / 86400e6) AS x
    FROM ($base_sessions)
    WHERE departure_time IS NOT NULL
),
span AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS low, greatest(max(x) - min(x), 1) AS width
    FROM leads
    HAVING count(*) > 0
),
binned AS (SELECT least(floor(10 * (x - low) / width), 9) AS bin FROM leads, span)
SELECT
    number::INT AS bin_number,
    low + width * number / 10 AS lower_edge,
    low + width * (number + 1) / 10 AS upper_edge,
    (SELECT count(*) FROM binned WHERE bin = number) AS session_count
FROM span, range(10) AS bins (number)
