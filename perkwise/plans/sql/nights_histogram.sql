-- Hotel nights in 20 equal-width bins.
WITH stays AS (SELECT nights::DOUBLE AS x FROM ($base_sessions) WHERE nights IS NOT NULL),
span AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS low, greatest(max(x) - min(x), 1) AS width
    FROM stays
    HAVING count(*) > 0
),
binned AS (SELECT least(floor(20 * (x - low) / width), 19) AS bin FROM stays, span)
SELECT
    number::INT AS bin_number,
    low + width * number / 20 AS lower_edge,
    low + width * (number + 1) / 20 AS upper_edge,
    (SELECT count(*) FROM binned WHERE bin = number) AS session_count
FROM span, range(20) AS bins (number)
