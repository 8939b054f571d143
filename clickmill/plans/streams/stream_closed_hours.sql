SELECT product_id, referrer, {{hour_floor}} AS hour_ms, {{action_counts}}
FROM ({{valid_messages}})
WHERE arrival_ms < hour_ms + 9000000
    AND hour_ms + 9000000 <= (SELECT epoch_ms(max(appended_at)) FROM topic_messages)
GROUP BY ALL
