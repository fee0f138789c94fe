WITH run AS (SELECT '20240101' AS first_day, '20240331' AS last_day)
SELECT * FROM $facts_of_run
