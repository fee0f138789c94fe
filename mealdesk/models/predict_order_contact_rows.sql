-- The orders that get a contact probability, with their true outcome.
SELECT tab_id, EXISTS (FROM $agent_chats c WHERE c.tab_id = o.tab_id)::INTEGER AS contacted
FROM order_history o
WHERE tab_id IS NOT NULL
GROUP BY tab_id
HAVING min(created_at) >= TIMESTAMP '2024-03-01'
