-- Departures and mean nights per month of the year.
SELECT *
FROM ($calendar_months)
LEFT JOIN (
    SELECT
        month(departure_time)::INT AS month_number,
        count(*) AS departures,
        avg(nights) AS avg_nights
    FROM ($base_sessions)
    GROUP BY ALL
) USING (month_number)
