WITH ranges AS (
    SELECT topic, partition_id, (epoch_ms(appended_at) // 4000 + 1) * 4000 AS batch_ms,
        min(msg_offset) AS oldest, max(msg_offset) + 1 AS reached, count(*) AS messages
    FROM topic_messages
    GROUP BY ALL
),
standing AS (
    SELECT topic, partition_id, min(oldest) AS origin,
        unnest((SELECT list(DISTINCT batch_ms) FROM ranges)) AS batch_ms
    FROM ranges
    GROUP BY topic, partition_id
)
SELECT topic, partition_id, batch_ms,
    coalesce(max(reached) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), origin)
        AS from_offset,
    coalesce(max(reached) OVER w, origin) AS until_offset,
    coalesce(messages, 0) AS message_count
FROM standing LEFT JOIN ranges USING (topic, partition_id, batch_ms)
WINDOW w AS (PARTITION BY topic, partition_id ORDER BY batch_ms)
