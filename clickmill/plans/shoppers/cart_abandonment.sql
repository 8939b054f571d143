WITH carts AS (
    SELECT cart.*, coalesce(purchase.time_stamp - cart.time_stamp > 86400000, true) AS abandoned
    FROM (FROM activities WHERE action_code = 1) cart
    ASOF LEFT JOIN (FROM activities WHERE action_code = 2) purchase
        ON purchase.user_id = cart.user_id AND purchase.product_id = cart.product_id
        AND cart.time_stamp <= purchase.time_stamp
)
SELECT product_id, {{day_floor}} AS day_ms, {{total_discount}} > 0 AS discounted,
    count(*) AS cart_count, count(*) FILTER (abandoned) AS abandoned_count,
    coalesce(sum(retail_price) FILTER (abandoned), 0)::BIGINT AS abandoned_value
FROM carts
GROUP BY ALL
