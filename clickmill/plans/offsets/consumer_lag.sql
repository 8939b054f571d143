WITH marked AS (
    SELECT *, msg_offset >= resume_offset OR resume_offset IS NULL AS pending
    FROM topic_messages FULL JOIN ({{resume_positions}}) USING (topic, partition_id)
)
SELECT topic, partition_id, resume_offset, max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (pending) AS pending_count,
    coalesce(
        (SELECT epoch_ms(max(appended_at)) FROM topic_messages)
            - epoch_ms(min(appended_at) FILTER (pending)),
        0
    ) AS lag_ms
FROM marked
GROUP BY topic, partition_id, resume_offset
