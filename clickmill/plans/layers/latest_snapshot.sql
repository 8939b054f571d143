SELECT product_id, referrer, epoch_hour, max(batch_ms) AS batch_ms,
    arg_max(view_count, batch_ms) AS view_count,
    arg_max(cart_count, batch_ms) AS cart_count,
    arg_max(purchase_count, batch_ms) AS purchase_count,
    count(DISTINCT batch_ms) AS snapshot_count
FROM state_snapshots
GROUP BY product_id, referrer, epoch_hour
