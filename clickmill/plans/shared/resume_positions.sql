SELECT topic, partition_id, max(until_offset) AS resume_offset FROM offset_log GROUP BY ALL
