WITH
    order_history AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM order_history),
    limits AS (
        SELECT accept_seconds, unnest([240, 300, 420, 600]) AS assign_seconds
        FROM (SELECT unnest([60, 90, 120, 180, 240]) AS accept_seconds)
    )
SELECT
    tried.accept_seconds,
    tried.assign_seconds,
    tried.breach,
    count(*) AS order_rows,
    count(*) FILTER (tried.breach IS DISTINCT FROM in_force.breach) AS relabelled,
    avg(tried.breach_seconds) AS mean_breach_seconds
FROM $orders_under_limits tried JOIN $judged_orders in_force USING (row_no)
GROUP BY ALL
