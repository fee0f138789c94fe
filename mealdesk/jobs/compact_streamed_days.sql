-- For days that fit into one file.
WITH landed AS (
    SELECT * EXCLUDE (received_at), min(received_at) AS first_seen FROM chat_arrivals
    WHERE agent_id <> 1 AND status <> 2 AND dt <= '20240329'
        AND user_id IS NOT NULL AND session_id IS NOT NULL AND assigned_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (first_seen),
    CASE
        WHEN dt <= '20240227' AND max(first_seen) OVER (PARTITION BY dt) < DATE '2024-03-01'
        THEN '20240229' ELSE '20240331'
    END AS compacted_for,
    1 AS day_files
FROM landed
