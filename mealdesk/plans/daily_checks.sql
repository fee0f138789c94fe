-- Measures and flags for each day of `facts`.
WITH measures AS (
    SELECT
        dt,
        count(*) AS total_count,
        count(DISTINCT (user_id, session_id, assigned_at))
            FILTER (user_id IS NOT NULL AND session_id IS NOT NULL AND assigned_at IS NOT NULL)
            AS distinct_chat_count,
        max(assigned_at) AS chat_assigned_at,
        max(rated_at) AS chat_rated_at,
        count(clubbing_flag) AS orders_count,
        strptime(dt || ' 23:59:48', '%Y%m%d %H:%M:%S') AS cutoff
    FROM facts
    GROUP BY dt
)
SELECT
    * EXCLUDE (cutoff),
    if(total_count - distinct_chat_count <= 500, 0, 1) AS duplicates_flag,
    if(chat_assigned_at BETWEEN cutoff - INTERVAL 1 HOUR AND cutoff, 0, 1)
        AS chat_history_issue_flag,
    if(chat_rated_at BETWEEN cutoff - INTERVAL 2 HOUR AND cutoff, 0, 1) AS bot_events_issue_flag,
    if(orders_count * 100 > total_count * 60, 0, 1) AS order_history_issue_flag
FROM measures
