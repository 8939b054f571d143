sum(view_count)::BIGINT AS view_count,
sum(cart_count)::BIGINT AS cart_count,
sum(purchase_count)::BIGINT AS purchase_count
