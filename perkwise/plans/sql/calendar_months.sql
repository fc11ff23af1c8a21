-- The twelve months of the year.
SELECT number::INT AS month_number, monthname(make_date(2024, number, 1)) AS month_name
FROM range(1, 13) AS months (number)
