-- The users and the revenue behind each persona.
SELECT
    priority,
    persona,
    perk,
    count(user_id) AS n_users,
    count(user_id) / nullif(sum(count(user_id)) OVER (), 0) AS user_share,
    coalesce(sum(revenue), 0) AS revenue_usd,
    coalesce(sum(revenue), 0) / nullif(sum(sum(revenue)) OVER (), 0) AS revenue_share
FROM ($persona_catalogue)
LEFT JOIN ($persona_perks) USING (priority, persona, perk)
LEFT JOIN ($persona_measures) USING (user_id)
GROUP BY priority, persona, perk
