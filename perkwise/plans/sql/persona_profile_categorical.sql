-- The most common value of five text attributes per persona.
WITH described AS (
    SELECT persona, attributes.* EXCLUDE (user_id)
    FROM ($persona_perks)
    JOIN ($user_text_attributes) AS attributes USING (user_id)
),
counted AS (
    SELECT persona, attribute, value, count(value) AS n
    FROM described UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (persona))))
    GROUP BY persona, attribute, value
)
SELECT persona, attribute, first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM counted
GROUP BY persona, attribute
