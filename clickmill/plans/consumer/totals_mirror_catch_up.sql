WITH consumed AS (
    SELECT product_id, referrer, time_stamp // 3600000 AS epoch_hour, {{action_counts}},
        (sum((action_code IN (0, 1, 2))::INT)
            FILTER (arrival_ms < epoch_ms(TIMESTAMP '2025-03-31 09:30:00')))::BIGINT
            AS views_after_restart
    FROM ({{valid_messages}})
    GROUP BY ALL
),
repaired AS (
    SELECT * FROM ({{recounted_day}})
    UNION ALL
    SELECT * EXCLUDE (views_after_restart)
    FROM consumed
    WHERE epoch_hour // 24 * 86400000 <> epoch_ms(TIMESTAMP '2025-03-30')
)
SELECT repaired.*, views_after_restart
FROM repaired LEFT JOIN consumed USING (product_id, referrer, epoch_hour)
