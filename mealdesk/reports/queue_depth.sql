WITH
    chats AS $agent_chats,
    marks AS (
        FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 5 MINUTE) marks(mark)
    ),
    queued AS (
        SELECT
            mark,
            count(landed_at) AS waiting,
            date_sub('second', min(landed_at), mark) AS longest_wait_seconds
        FROM marks LEFT JOIN chats ON landed_at <= mark AND mark < assigned_at
        GROUP BY mark
    ),
    handled AS (
        SELECT mark, count(assigned_at) AS in_progress
        FROM marks LEFT JOIN chats ON assigned_at <= mark AND mark < resolved_at
        GROUP BY mark
    )
SELECT mark, waiting, in_progress, longest_wait_seconds FROM queued JOIN handled USING (mark)
