-- The chats that get a probability of a low rating, with their true outcome.
SELECT
    user_id,
    session_id,
    assigned_at,
    tab_id,
    dt,
    CASE WHEN csat IN ('1', '2') THEN 1 WHEN csat IN ('3', '4', '5') THEN 0 END AS low_rating
FROM $agent_chats
WHERE dt >= '20240301'
