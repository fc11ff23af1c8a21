-- How alike the two arms of the perk test are in each persona measure.
WITH measured AS (
    SELECT
        persona, arm, revenue, clicks, cancel_share, mean_nights AS nights,
        hotel_bookings::DOUBLE AS hotels, bags, discounts AS discount_usage
    FROM ($perk_test_enrolments)
    JOIN ($persona_perks) USING (user_id)
    JOIN ($persona_measures) USING (user_id)
)
SELECT
    persona,
    measure,
    count(value) FILTER (arm = 'perk') AS perk_users,
    avg(value) FILTER (arm = 'perk') AS perk_mean,
    count(value) FILTER (arm = 'control') AS control_users,
    avg(value) FILTER (arm = 'control') AS control_mean,
    (perk_mean - control_mean) / nullif(sqrt(
        (var_samp(value) FILTER (arm = 'perk') + var_samp(value) FILTER (arm = 'control')) / 2
    ), 0) AS standardized_difference
FROM measured UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (persona, arm))))
GROUP BY persona, measure
