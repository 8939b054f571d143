WITH keyed AS (
    SELECT (product_id, referrer, time_stamp // 3600000) AS key, arrival_ms, action_code,
        unnest([15, 30, 90, 180, 360, 720])::BIGINT * 60000 AS timeout_ms
    FROM ({{valid_messages}})
),
gaps AS (
    SELECT *,
        arrival_ms - lag(arrival_ms) OVER (PARTITION BY timeout_ms, key ORDER BY arrival_ms) AS idle_ms
    FROM keyed
),
numbered AS (
    SELECT *,
        count(*) FILTER (idle_ms > timeout_ms)
            OVER (PARTITION BY timeout_ms, key ORDER BY arrival_ms) AS run
    FROM gaps
),
runs AS (
    SELECT timeout_ms, run, count(*) FILTER (action_code IN (0, 1, 2)) AS views,
        max(arrival_ms) + timeout_ms - min(arrival_ms) AS held_ms,
        run < max(run) OVER (PARTITION BY timeout_ms, key) AS overwritten
    FROM numbered
    GROUP BY timeout_ms, key, run
)
SELECT timeout_ms, count(*) FILTER (run = 0) AS key_count, count(*) FILTER (run = 1) AS reset_keys,
    sum(views)::BIGINT AS view_count, sum(views * overwritten::INT)::BIGINT AS lost_views,
    sum(held_ms) / 3600000 AS state_hours
FROM runs
GROUP BY ALL
