WITH actions AS ({{valid_messages}})
SELECT user_id, product_id, count(*) AS add_count, min(time_stamp) AS first_added_ms,
    max(retail_price) AS max_price
FROM actions cart
WHERE action_code = 1 AND NOT EXISTS (
    SELECT 1 FROM actions purchase
    WHERE purchase.action_code = 2 AND purchase.user_id = cart.user_id
        AND purchase.product_id = cart.product_id AND purchase.appended_at >= cart.appended_at
)
GROUP BY ALL
