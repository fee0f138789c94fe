SELECT * FROM $agent_chats
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND assigned_at IS NOT NULL
