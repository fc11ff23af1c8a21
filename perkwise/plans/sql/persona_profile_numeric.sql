-- The mean of every model feature per persona.
SELECT persona, count(*) AS n_users, avg(COLUMNS(* EXCLUDE (user_id, priority, persona, perk)))
FROM (SELECT * FROM ($persona_perks) JOIN ($user_model_features) USING (user_id))
GROUP BY persona
