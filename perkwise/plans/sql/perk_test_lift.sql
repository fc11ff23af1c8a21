-- The booking rates of both arms of the perk test, per persona.
WITH enrolled AS ($perk_test_enrolments),
bookers AS (
    SELECT DISTINCT user_id, true AS has_booked
    FROM enrolled JOIN ($merge_session_feed) USING (user_id)
    WHERE session_start > sent_at
        AND (flight_booked OR hotel_booked)
        AND NOT coalesce(cancellation, false)
),
arms AS (
    SELECT
        persona,
        count(*) FILTER (arm = 'perk') AS perk_users,
        count(has_booked) FILTER (arm = 'perk') AS perk_bookers,
        perk_bookers / nullif(perk_users, 0) AS perk_rate,
        count(*) FILTER (arm = 'control') AS control_users,
        count(has_booked) FILTER (arm = 'control') AS control_bookers,
        control_bookers / nullif(control_users, 0) AS control_rate,
        perk_rate - control_rate AS lift,
        count(has_booked) / count(*) AS p
    FROM enrolled JOIN ($persona_perks) USING (user_id) LEFT JOIN bookers USING (user_id)
    GROUP BY persona
)
SELECT
    * EXCLUDE (p),
    CASE WHEN lift IS NOT NULL AND p > 0 AND p < 1
         THEN lift / sqrt(p * (1 - p) * (1 / perk_users + 1 / control_users)) END AS z_score
FROM arms
