SELECT
    dt,
    count(*) AS chats,
    count(update_id) AS updated,
    count(*) - count(resolved_at) AS unresolved,
    count(rating) AS rated,
    avg(rating) AS mean_csat
FROM (
    SELECT DISTINCT *, if(csat SIMILAR TO '[1-5]', csat, NULL)::INTEGER AS rating
    FROM $upsert_chat_updates
    WHERE NOT (agent_id = 1 OR status = 2)
)
GROUP BY dt
