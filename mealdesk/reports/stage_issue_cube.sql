SELECT
    grouping(order_stage, breach, tags)::INTEGER AS level,
    order_stage,
    breach,
    tags,
    count(*) AS fact_rows,
    count(DISTINCT user_id) AS users,
    avg(aht) FILTER (aht >= 0) AS mean_aht
FROM $build_chat_facts
GROUP BY CUBE (order_stage, breach, tags)
HAVING fact_rows > 0
