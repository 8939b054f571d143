SELECT topic, partition_id, msg_offset, msg_value, reason
FROM ({{checked_messages}})
WHERE reason IS NOT NULL
