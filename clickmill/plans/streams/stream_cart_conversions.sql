WITH actions AS ({{timely_messages}})
SELECT DISTINCT user_id, product_id, cart.time_stamp AS cart_ms, purchase.time_stamp AS purchase_ms,
    purchase.time_stamp - cart.time_stamp AS wait_ms
FROM actions cart JOIN actions purchase USING (user_id, product_id)
WHERE cart.action_code = 1 AND purchase.action_code = 2 AND wait_ms BETWEEN 0 AND 1800000
