WITH keyed AS (SELECT *, time_stamp // 3600000 AS epoch_hour FROM ({{valid_messages}})),
gaps AS (
    SELECT *, arrival_ms - lag(arrival_ms) OVER arrivals AS idle_ms
    FROM keyed
    WINDOW arrivals AS (PARTITION BY product_id, referrer, epoch_hour ORDER BY arrival_ms)
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (idle_ms > 5400000) OVER arrivals AS run_count
    FROM gaps
    WINDOW arrivals AS (PARTITION BY product_id, referrer, epoch_hour ORDER BY arrival_ms)
),
runs AS (
    SELECT product_id, referrer, epoch_hour, {{action_counts}}, run_count FROM numbered GROUP BY ALL
)
SELECT * FROM runs
QUALIFY run_count = max(run_count) OVER (PARTITION BY product_id, referrer, epoch_hour)
