SELECT time_stamp // 3600000 AS epoch_hour, product_id, user_id, referrer, retail_price,
    product_discount_pct, cart_discount_pct, action_code, margin_pct
FROM ({{valid_messages}})
WHERE product_id IN (1001, 1002)
    AND time_stamp >= epoch_ms(TIMESTAMP '2025-03-31 06:00:00')
    AND time_stamp < epoch_ms(TIMESTAMP '2025-03-31 12:00:00')
