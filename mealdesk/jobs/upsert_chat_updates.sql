WITH winners AS (
    SELECT DISTINCT * EXCLUDE (received_at) FROM chat_updates
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND assigned_at IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY user_id, session_id, assigned_at)
)
SELECT h.*, NULL::BIGINT AS update_id
FROM chat_history h ANTI JOIN winners USING (user_id, session_id, assigned_at)
UNION ALL BY NAME
SELECT * FROM winners
