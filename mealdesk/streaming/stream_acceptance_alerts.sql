SELECT
    tab_id,
    min(created_at) + INTERVAL 2 MINUTE AS deadline,
    ifnull(min(linked_at), min(rejected_at)) AS answered_at,
    CASE
        WHEN count(linked_at) > 0 THEN 'accepted_late'
        WHEN count(rejected_at) > 0 THEN 'rejected_late'
        ELSE 'unanswered'
    END AS outcome,
    date_sub('second', deadline, answered_at) AS seconds_late
FROM order_history
WHERE tab_id IS NOT NULL
GROUP BY tab_id
HAVING deadline IS NOT NULL AND (answered_at IS NULL OR answered_at >= deadline)
