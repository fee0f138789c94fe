-- The distinct chats that a person handled and that weren't withdrawn.
SELECT DISTINCT * FROM chat_history WHERE NOT (agent_id = 1 OR status = 2)
