SELECT product_id, referrer, epoch_hour, view_count, cart_count, purchase_count,
    batch_ms AS last_batch_ms
FROM (SELECT * FROM hourly_totals UNION ALL BY NAME SELECT * FROM state_snapshots)
QUALIFY row_number() OVER (
    PARTITION BY product_id, referrer, epoch_hour ORDER BY batch_ms DESC NULLS LAST
) = 1
