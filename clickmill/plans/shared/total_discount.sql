(product_discount_pct::BIGINT + cart_discount_pct)
