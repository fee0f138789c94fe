WITH RECURSIVE
    chats AS (SELECT * FROM $agent_chats WHERE session_id IS NOT NULL),
    topics AS (SELECT DISTINCT session_id, tab_id FROM chats),
    reachable(session_id, other_id) AS (
        SELECT session_id, session_id FROM topics
        UNION
        SELECT r.session_id, onward.session_id
        FROM reachable r
        JOIN topics t ON t.session_id = r.other_id
        JOIN topics onward ON onward.tab_id = t.tab_id
    ),
    members AS (SELECT session_id, min(other_id) AS case_id FROM reachable GROUP BY session_id),
    cases AS (
        SELECT
            case_id,
            count(DISTINCT session_id) AS case_sessions,
            count(DISTINCT tab_id) AS case_orders,
            count(*) AS case_chats,
            min(assigned_at) AS opened_at
        FROM members JOIN chats USING (session_id)
        GROUP BY case_id
    )
SELECT * FROM members JOIN cases USING (case_id)
