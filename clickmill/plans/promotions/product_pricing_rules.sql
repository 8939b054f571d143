SELECT product_id, list_price, {{rule_discount}} AS discount_pct, {{rule_margin}} AS margin_pct,
    {{price_ceiling}} AS price_ceiling, list_price BETWEEN 1 AND price_ceiling AS price_ok
FROM products
