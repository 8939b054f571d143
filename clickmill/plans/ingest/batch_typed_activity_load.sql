SELECT {{hour_label}} AS hour_label, product_id, user_id, referrer, retail_price,
    product_discount_pct, cart_discount_pct, action_code, margin_pct, {{sorted_tags}} AS input_props
FROM ({{valid_lines}})
