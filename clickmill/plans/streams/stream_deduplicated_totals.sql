SELECT product_id, referrer, time_stamp // 3600000 AS epoch_hour, {{action_counts}}
FROM (
    SELECT DISTINCT time_stamp, product_id, user_id, referrer, retail_price, product_discount_pct,
        cart_discount_pct, action_code, margin_pct
    FROM ({{timely_messages}})
)
GROUP BY ALL
