-- The stored sessions once the whole feed is merged in.
WITH winners AS ($newest_deliveries)
SELECT DISTINCT *, NULL::BIGINT AS delivery_id, 'kept' AS merge_action
FROM sessions ANTI JOIN winners USING (session_id)
UNION ALL BY NAME
SELECT
    * EXCLUDE (received_at),
    if(session_id IN (SELECT session_id FROM sessions), 'updated', 'inserted') AS merge_action
FROM winners
