WITH
    hourly AS (
        SELECT city_name, date_trunc('hour', assigned_at) AS hour_start, count(*) AS chats
        FROM $agent_chats
        JOIN (SELECT tab_id, min(city_name) AS city_name FROM order_history GROUP BY tab_id)
            USING (tab_id)
        WHERE city_name IS NOT NULL AND assigned_at IS NOT NULL
        GROUP BY ALL
    ),
    baselines AS (
        SELECT h.* EXCLUDE (days_back), ifnull(earlier.chats, 0) AS usual
        FROM (SELECT *, unnest(range(1, 29)) AS days_back FROM hourly) h
        LEFT JOIN hourly earlier
            ON earlier.city_name = h.city_name
            AND earlier.hour_start = h.hour_start - to_days(days_back)
    )
SELECT
    city_name,
    hour_start,
    chats,
    avg(usual) AS baseline_mean,
    stddev_pop(usual) AS baseline_sd,
    chats >= 5 AND chats > baseline_mean + 3 * baseline_sd + 1e-9 AS is_spike
FROM baselines
GROUP BY city_name, hour_start, chats
