-- Each persona's conversion with and without each kind of discount.
WITH members AS ($persona_perks),
covered AS ($discount_categories),
cells AS (
    SELECT * FROM (SELECT DISTINCT persona FROM members), (SELECT DISTINCT category FROM covered)
)
SELECT
    persona,
    category,
    count(user_id) AS session_count,
    count(*) FILTER (is_booked) AS booked_sessions,
    booked_sessions / nullif(session_count, 0) AS conversion_rate
FROM cells
LEFT JOIN (SELECT * FROM covered JOIN members USING (user_id)) USING (persona, category)
GROUP BY persona, category
