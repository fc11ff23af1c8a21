-- What describes each user of the CSV export in words.
SELECT
    user_id,
    any_value(top_destination) AS top_destination,
    any_value(age_group) AS age_group,
    arg_min(gender, line_id) AS gender,
    arg_min(home_country, line_id) AS home_country,
    arg_min(home_city, line_id) AS home_city
FROM ($load_session_export)
JOIN ($export_user_profiles) USING (user_id)
GROUP BY user_id
