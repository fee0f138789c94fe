WITH chats AS $agent_chats
SELECT user_id, session_id, assigned_at, tab_id, dt, node FROM $chats_with_nodes
