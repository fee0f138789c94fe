WITH
    run AS (SELECT '20240330' AS first_day, '20240331' AS last_day),
    facts AS $facts_of_run,
    filled AS (
        SELECT
            dt,
            count(tags) AS tagged_rows,
            count(node) AS node_rows,
            count(order_stage) AS staged_rows
        FROM facts
        GROUP BY dt
    )
SELECT * FROM $daily_checks JOIN filled USING (dt)
