-- The marketing profile of each active user.
WITH studied AS ($base_sessions),
totals AS ($profile_totals)
SELECT
    totals.*,
    cadence.* EXCLUDE (user_id, sessions_count),
    age,
    age_group,
    if(rooms_mean > 1 OR nights_mean > 4, 1, 0) AS family_flag,
    high_value_flag,
    frequent_flag
FROM totals
JOIN ($session_cadence) AS cadence USING (user_id)
JOIN ($user_age_groups) USING (user_id)
JOIN ($user_value_flags) USING (user_id)
