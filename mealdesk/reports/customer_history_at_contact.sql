WITH
    chats AS MATERIALIZED (SELECT *, row_number() OVER () AS chat_no FROM $agent_chats),
    starts AS (
        UNPIVOT (
            SELECT
                user_id, min(created_at) AS placed, min(rejected_at) AS rejected,
                min(delivered_at) FILTER (delivered_at >= est_del_time) AS late
            FROM $timed_orders WHERE tab_id IS NOT NULL GROUP BY user_id, tab_id
        ) ON placed, rejected, late INTO NAME kind VALUE since
    ),
    all_starts AS (
        FROM starts
        UNION ALL
        SELECT user_id, 'session', min(assigned_at) FROM chats
        WHERE session_id IS NOT NULL GROUP BY user_id, session_id
    ),
    counts AS (
        SELECT
            chat_no,
            count(*) FILTER (kind = 'placed') AS placed_orders,
            count(*) FILTER (kind = 'rejected') AS rejected_orders,
            count(*) FILTER (kind = 'late') AS late_orders,
            count(*) FILTER (kind = 'session') AS earlier_sessions
        FROM chats c LEFT JOIN all_starts s
        ON c.user_id = s.user_id AND since >= assigned_at - INTERVAL 60 DAY AND since < assigned_at
        WHERE c.user_id <> 0 AND assigned_at IS NOT NULL
        GROUP BY chat_no
    ),
    ratings AS (
        SELECT c.chat_no, first(r.csat ORDER BY r.rated_at DESC, r.csat)::INT AS last_csat
        FROM chats c JOIN chats r ON c.user_id = r.user_id AND r.rated_at < c.assigned_at
        WHERE c.user_id <> 0 AND r.csat IN ('1', '2', '3', '4', '5')
        GROUP BY c.chat_no
    )
SELECT
    user_id, session_id, assigned_at, tab_id, dt,
    placed_orders, rejected_orders, late_orders, earlier_sessions, last_csat
FROM chats LEFT JOIN counts USING (chat_no) LEFT JOIN ratings USING (chat_no)
