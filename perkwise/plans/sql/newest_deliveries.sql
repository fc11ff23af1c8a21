-- The version of each fed session that was received last.
SELECT *
FROM session_feed
WHERE session_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC, delivery_id DESC) = 1
