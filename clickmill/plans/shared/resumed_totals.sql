SELECT product_id, referrer, time_stamp // 3600000 AS epoch_hour, {{action_counts}}
FROM ({{valid_messages}}) JOIN ({{resume_positions}}) USING (topic, partition_id)
WHERE msg_offset >= resume_offset
GROUP BY ALL
