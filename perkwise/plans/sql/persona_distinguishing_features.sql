-- The five model features in which each persona lies farthest from the mean of all users.
WITH cells AS (
    SELECT *
    FROM (SELECT user_id, COLUMNS(* EXCLUDE (user_id))::DOUBLE FROM ($user_model_features))
        UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (user_id))))
),
overall AS (
    SELECT feature, avg(value) AS overall_mean, stddev_pop(value) AS deviation
    FROM cells
    GROUP BY feature
    HAVING min(value) < max(value)
),
compared AS (
    SELECT
        persona,
        feature,
        avg(value) AS segment_mean,
        overall_mean,
        (segment_mean - overall_mean) / deviation AS deviations
    FROM cells JOIN ($persona_perks) USING (user_id) JOIN overall USING (feature)
    GROUP BY persona, feature, overall_mean, deviation
)
SELECT
    *,
    row_number() OVER (PARTITION BY persona ORDER BY round(abs(deviations), 9) DESC, feature)::INT
        AS place
FROM compared
QUALIFY place <= 5
