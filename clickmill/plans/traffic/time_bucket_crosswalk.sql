WITH combinations AS (
    SELECT {{hour_label}} AS hour_label, time_stamp // 3600000 AS epoch_hour,
        {{hour_floor}} AS hour_ms, {{day_floor}} AS day_ms, count(*) AS activity_count
    FROM activities
    GROUP BY ALL
)
SELECT *, count(DISTINCT hour_label) OVER (PARTITION BY hour_ms) AS labels_in_hour FROM combinations
