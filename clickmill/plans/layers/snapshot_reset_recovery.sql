WITH run_ends AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM state_snapshots)
    WINDOW log AS (PARTITION BY product_id, referrer, epoch_hour ORDER BY batch_ms)
    QUALIFY coalesce(
        lead(view_count) OVER log < view_count
        OR lead(cart_count) OVER log < cart_count
        OR lead(purchase_count) OVER log < purchase_count
        OR lead(batch_ms) OVER log - batch_ms > 5400000,
        true
    )
)
SELECT product_id, referrer, epoch_hour, count(*) - 1 AS reset_count, {{summed_counts}},
    (sum(view_count) - arg_max(view_count, batch_ms))::BIGINT AS lost_views
FROM run_ends
GROUP BY product_id, referrer, epoch_hour
