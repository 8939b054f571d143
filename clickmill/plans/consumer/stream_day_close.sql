WITH hourly AS (
    SELECT * REPLACE (time_stamp // 3600000 * 3600000 AS time_stamp) FROM ({{valid_messages}})
),
periods AS (SELECT *, time_stamp < epoch_ms(TIMESTAMP '2025-03-31') AS closed FROM hourly)
SELECT product_id, referrer, if(closed, 'day', 'hour') AS grain,
    if(closed, {{day_floor}}, time_stamp) AS period_ms,
    {{action_counts}},
    nullif(count(DISTINCT user_id) FILTER (closed), 0) AS visitor_count,
    (sum((action_code IN (0, 1, 2))::INT)
        FILTER (closed AND arrival_ms < epoch_ms(TIMESTAMP '2025-03-31 01:30:00')))::BIGINT
        AS views_at_first_close
FROM periods
GROUP BY ALL
