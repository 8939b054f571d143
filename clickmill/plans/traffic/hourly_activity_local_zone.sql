WITH on_local_clock AS (SELECT * REPLACE (time_stamp + 19800000 AS time_stamp) FROM activities)
SELECT referrer, {{hour_floor}} - 19800000 AS hour_ms, {{day_floor}} - 19800000 AS day_ms,
    (({{hour_floor}} - {{day_floor}}) // 3600000)::INT AS local_hour, {{action_counts}}
FROM on_local_clock
GROUP BY ALL
