-- Each user's persona before and after the feed.
WITH merged AS ($merge_session_feed),
earlier AS ($persona_perks),
later AS (WITH sessions AS (SELECT * FROM merged) SELECT * FROM ($persona_perks))
SELECT
    user_id,
    earlier.persona AS old_persona,
    later.persona AS new_persona,
    later.perk,
    CASE WHEN old_persona = new_persona THEN 'same'
         WHEN old_persona != new_persona THEN 'changed'
         WHEN old_persona IS NULL THEN 'added'
         ELSE 'removed' END AS status
FROM earlier FULL JOIN later USING (user_id)
