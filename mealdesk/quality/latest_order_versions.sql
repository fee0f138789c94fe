WITH order_versions AS (
    SELECT *, list_value(*COLUMNS('_at$$')) AS times
    FROM (SELECT *, count(*) AS copies FROM order_history WHERE tab_id IS NOT NULL GROUP BY ALL)
)
SELECT
    tab_id,
    dt,
    status,
    list_max(times) AS last_event_at,
    list_count(times)::INTEGER AS filled_times,
    (sum(copies) OVER (PARTITION BY tab_id))::BIGINT AS source_rows,
    count(*) OVER (PARTITION BY tab_id) AS versions
FROM order_versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY tab_id
    ORDER BY last_event_at DESC NULLS LAST, filled_times DESC, dt DESC, status DESC NULLS LAST
)
