WITH pauses AS (
    SELECT *, time_stamp - lag(time_stamp) OVER (PARTITION BY user_id ORDER BY time_stamp) AS pause_ms
    FROM activities
),
numbered AS (
    SELECT *,
        count(*) FILTER (pause_ms > 1800000) OVER (PARTITION BY user_id ORDER BY time_stamp) AS visit
    FROM pauses
)
SELECT user_id, min(time_stamp) AS start_ms, max(time_stamp) AS end_ms,
    first(referrer ORDER BY time_stamp, referrer NULLS LAST) AS entry_referrer,
    count(*) AS activity_count,
    count(*) FILTER (action_code = 1) AS cart_count,
    count(*) FILTER (action_code = 2) AS purchase_count
FROM numbered
GROUP BY user_id, visit
