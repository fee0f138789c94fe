(WITH run AS (SELECT '20240101' AS first_day, '20240131' AS last_day) SELECT * FROM $facts_of_run)
UNION ALL
(WITH run AS (SELECT '20240201' AS first_day, '20240229' AS last_day) SELECT * FROM $facts_of_run)
UNION ALL
(WITH run AS (SELECT '20240301' AS first_day, '20240331' AS last_day) SELECT * FROM $facts_of_run)
