WITH starts AS (
    SELECT topic, partition_id,
        coalesce(
            max(msg_offset) FILTER (epoch_ms(appended_at) < epoch_ms(TIMESTAMP '2025-03-31')) + 1,
            min(msg_offset)
        ) AS start_offset
    FROM topic_messages
    GROUP BY ALL
)
SELECT topic, partition_id, start_offset, max(msg_offset) + 1 AS next_offset,
    count(*) FILTER (msg_offset >= start_offset) AS message_count,
    count(*) FILTER (msg_offset >= start_offset AND reason IS NULL) AS activity_count
FROM ({{checked_messages}}) JOIN starts USING (topic, partition_id)
GROUP BY ALL
