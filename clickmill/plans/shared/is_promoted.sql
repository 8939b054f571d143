(product_discount_pct <> 0 OR cart_discount_pct <> 0 OR referrer IS DISTINCT FROM 'site')
