SELECT
    strftime(day, '%Y%m%d') AS dt,
    ifnull(v.total_count, 0) AS total_count,
    ifnull(v.distinct_chat_count, 0) AS distinct_chat_count,
    chat_assigned_at,
    chat_rated_at,
    ifnull(v.orders_count, 0) AS orders_count,
    ifnull(v.duplicates_flag, 0) AS duplicates_flag,
    if(chat_assigned_at >= day::DATE + TIME '22:59:48', 0, 1) AS chat_history_issue_flag,
    if(chat_rated_at >= day::DATE + TIME '21:59:48', 0, 1) AS bot_events_issue_flag,
    ifnull(v.order_history_issue_flag, 1) AS order_history_issue_flag
FROM generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) calendar(day)
LEFT JOIN $validate_chat_facts v ON v.dt = strftime(day, '%Y%m%d')
