SELECT time_stamp, product_id, user_id, referrer, action_code, {{total_discount}} AS total_discount_pct
FROM activities
WHERE total_discount_pct > 25 AND action_code <> 2
