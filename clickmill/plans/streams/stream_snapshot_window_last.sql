SELECT ((batch_ms + 3999) // 4000 + slides) * 4000 AS window_end_ms, product_id, referrer,
    epoch_hour, batch_ms, view_count, cart_count, purchase_count
FROM (SELECT *, unnest([0, 1, 2]) AS slides FROM state_snapshots)
QUALIFY row_number() OVER (
    PARTITION BY window_end_ms, product_id, referrer, epoch_hour ORDER BY batch_ms DESC
) = 1
