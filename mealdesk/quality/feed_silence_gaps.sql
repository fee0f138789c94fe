WITH
    beats AS (
        SELECT 'chat_assigned' AS feed, assigned_at AS gap_start FROM chat_history
        UNION SELECT 'chat_rated', rated_at FROM chat_history
        UNION SELECT 'order_created', created_at FROM order_history
        UNION SELECT 'bot_step', created_at FROM bot_events
    ),
    gaps AS (
        SELECT
            *,
            gap_start::DATE AS day,
            lead(gap_start) OVER (PARTITION BY feed ORDER BY gap_start) AS gap_end,
            epoch_us(gap_end) - epoch_us(gap_start) AS micros
        FROM beats
    )
SELECT
    feed,
    day,
    gap_start,
    gap_end,
    micros // 1000000 AS gap_seconds,
    count(*) FILTER (micros > 3600000000) OVER (PARTITION BY feed, day) AS long_gaps
FROM gaps
WHERE micros IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, day ORDER BY micros DESC, gap_start) = 1
