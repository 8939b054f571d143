WITH keyed AS (
    SELECT *, time_stamp // 3600000 AS epoch_hour, (arrival_ms // 4000 + 1) * 4000 AS batch_ms
    FROM ({{valid_messages}})
)
SELECT DISTINCT batch_ms, product_id, referrer, epoch_hour,
    count(*) FILTER (action_code IN (0, 1, 2)) OVER so_far AS view_count,
    count(*) FILTER (action_code = 1) OVER so_far AS cart_count,
    count(*) FILTER (action_code = 2) OVER so_far AS purchase_count
FROM keyed
WINDOW so_far AS (PARTITION BY product_id, referrer, epoch_hour ORDER BY batch_ms)
