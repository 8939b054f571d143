WITH covered AS (
    SELECT *, unnest(range(from_offset, until_offset)) AS msg_offset
    FROM (SELECT DISTINCT * FROM offset_log)
)
SELECT topic, partition_id, msg_offset, count(from_offset) AS times_consumed, msg_value
FROM topic_messages
JOIN ({{resume_positions}}) USING (topic, partition_id)
LEFT JOIN covered USING (topic, partition_id, msg_offset)
WHERE msg_offset < resume_offset
GROUP BY ALL
HAVING times_consumed <> 1
