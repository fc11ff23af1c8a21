-- The sessions of each of three overlapping demographic groups.
WITH base AS ($base_sessions)
SELECT 'married_with_children' AS group_name, * FROM base WHERE married AND has_children
UNION ALL
SELECT 'single_no_children', * FROM base WHERE NOT married AND NOT has_children
UNION ALL
SELECT 'under_30', * FROM base WHERE 2024 - year(birthdate) < 30
