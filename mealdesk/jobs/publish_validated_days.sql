SELECT
    dt,
    if(duplicates_flag + order_history_issue_flag > 0, 'held', 'published') AS decision,
    chat_history_issue_flag + bot_events_issue_flag > 0 AS stale,
    if(decision = 'published', total_count, 0) AS published_rows,
    if(decision = 'held', total_count, 0) AS held_rows
FROM $validate_chat_facts
