SELECT
    breach,
    step,
    count(*) FILTER (delay < 0) AS met,
    count(*) FILTER (delay >= 0) AS missed,
    count(*) FILTER (delay IS NULL) AS unjudged,
    avg(delay // 1000000) FILTER (delay >= 0) AS mean_seconds_late
FROM (SELECT breach, unnest(labels) AS step, unnest(delays) AS delay FROM $judged_orders)
GROUP BY ALL
