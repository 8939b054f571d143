WITH sold AS (
    SELECT referrer, {{day_floor}} AS day_ms, product_id, {{action_counts}} FROM activities GROUP BY ALL
)
SELECT referrer, day_ms,
    (row_number() OVER (
        PARTITION BY referrer, day_ms ORDER BY purchase_count DESC, view_count DESC, product_id
    ))::INT AS rank_no,
    product_id, purchase_count, view_count,
    purchase_count / sum(purchase_count) OVER (PARTITION BY referrer, day_ms) AS purchase_share
FROM sold
WHERE purchase_count > 0
QUALIFY rank_no <= 10
