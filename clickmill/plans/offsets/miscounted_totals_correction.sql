SELECT product_id, referrer, time_stamp // 3600000 AS epoch_hour,
    count(*) FILTER (times_consumed = 0) AS skipped_count,
    count(*) FILTER (times_consumed > 1) AS replayed_count,
    sum(CASE WHEN action_code IN (0, 1, 2) THEN 1 - times_consumed ELSE 0 END)::BIGINT AS view_delta,
    sum(CASE WHEN action_code = 1 THEN 1 - times_consumed ELSE 0 END)::BIGINT AS cart_delta,
    sum(CASE WHEN action_code = 2 THEN 1 - times_consumed ELSE 0 END)::BIGINT AS purchase_delta
FROM ({{valid_messages}}) JOIN ({{miscounted_messages}}) USING (topic, partition_id, msg_offset)
GROUP BY ALL
