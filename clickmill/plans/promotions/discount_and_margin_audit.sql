SELECT product_id, {{day_floor}} AS day_ms,
    count(*) FILTER ({{is_promoted}} AND product_discount_pct <> {{rule_discount}}) AS bad_discount_rows,
    count(*) FILTER ({{is_promoted}} AND CASE
        WHEN product_id % 5 = 0 THEN cart_discount_pct <> 10 ELSE cart_discount_pct NOT IN (0, 5)
    END) AS bad_cart_rows,
    count(*) FILTER (margin_pct <> {{rule_margin}}) AS bad_margin_rows
FROM activities
GROUP BY ALL
HAVING bad_discount_rows + bad_cart_rows + bad_margin_rows > 0
