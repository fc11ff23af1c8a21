-- Each active user's age at the end of the data, and its band.
WITH ages AS (
    SELECT
        user_id,
        epoch_us(max(max(session_end)) OVER ()) - epoch_us(max(birthdate)::TIMESTAMP) AS lived,
        trunc(floor(lived / 86400e6) / 365.25)::INT AS age
    FROM ($base_sessions)
    GROUP BY user_id
)
SELECT * FROM ($age_bands)
