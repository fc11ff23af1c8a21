-- The marketing profile with the channel features.
SELECT * FROM ($user_profile_features) JOIN ($user_channel_features) USING (user_id)
