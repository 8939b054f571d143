SELECT product_id, referrer, time_stamp // 3600000 AS epoch_hour,
    (sum((action_code IN (0, 1, 2))::INT)
        FILTER (arrival_ms < epoch_ms(TIMESTAMP '2025-03-31 09:30:00')))::BIGINT AS views_at_stop,
    {{action_counts}}, count(*) AS lake_rows
FROM ({{valid_messages}})
GROUP BY ALL
