-- The band of each user's age in the table named `ages`.
SELECT
    user_id,
    age,
    CASE WHEN age BETWEEN 0 AND 23 THEN '<25'
         WHEN age BETWEEN 24 AND 33 THEN '25-34'
         WHEN age BETWEEN 34 AND 43 THEN '35-44'
         WHEN age BETWEEN 44 AND 53 THEN '45-54'
         WHEN age BETWEEN 54 AND 63 THEN '55-64'
         WHEN age BETWEEN 64 AND 119 THEN '65+' END AS age_group
FROM ages
