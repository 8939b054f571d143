SELECT topic, partition_id, (epoch_ms(appended_at) // 4000 + 1) * 4000 AS batch_ms,
    min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset, count(*) AS message_count
FROM topic_messages
GROUP BY ALL
