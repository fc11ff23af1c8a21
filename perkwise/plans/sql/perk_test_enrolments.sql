-- The first usable enrolment of each user in the perk test.
SELECT *
FROM perk_offers
WHERE user_id IS NOT NULL AND sent_at IS NOT NULL AND arm IN ('perk', 'control')
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sent_at, offer_id) = 1
