WITH levels AS (
    SELECT 'product_referrer' AS level, product_id, referrer, {{action_counts}} FROM activities GROUP BY ALL
    UNION ALL SELECT 'product', product_id, NULL, {{action_counts}} FROM activities GROUP BY product_id
    UNION ALL SELECT 'referrer', NULL, referrer, {{action_counts}} FROM activities GROUP BY referrer
    UNION ALL SELECT 'all', NULL, NULL, {{action_counts}} FROM activities
)
SELECT *,
    cart_count / nullif(view_count, 0) AS cart_rate,
    purchase_count / nullif(view_count, 0) AS purchase_rate
FROM levels
