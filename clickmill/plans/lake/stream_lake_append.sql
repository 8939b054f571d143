SELECT time_stamp // 3600000 AS epoch_hour, product_id, user_id, referrer, retail_price,
    product_discount_pct, cart_discount_pct, action_code, margin_pct
FROM ({{valid_messages}})
