-- What describes each active user in words.
SELECT user_id, top_destination, age_group, gender, home_country, home_city
FROM ($user_profile_features)
LEFT JOIN users USING (user_id)
