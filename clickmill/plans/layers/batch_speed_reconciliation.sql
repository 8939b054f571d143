WITH stored AS (
    SELECT * FROM hourly_totals WHERE epoch_hour // 24 * 86400000 = epoch_ms(TIMESTAMP '2025-03-30')
)
SELECT product_id, referrer, epoch_hour,
    coalesce(stored.view_count, 0) - coalesce(recount.view_count, 0) AS view_diff,
    coalesce(stored.cart_count, 0) - coalesce(recount.cart_count, 0) AS cart_diff,
    coalesce(stored.purchase_count, 0) - coalesce(recount.purchase_count, 0) AS purchase_diff,
    CASE
        WHEN stored.view_count IS NULL THEN 'missing'
        WHEN recount.view_count IS NULL THEN 'extra'
        WHEN view_diff = 0 AND cart_diff = 0 AND purchase_diff = 0 THEN 'equal'
        ELSE 'differs'
    END AS status
FROM stored FULL JOIN ({{recounted_day}}) recount USING (product_id, referrer, epoch_hour)
