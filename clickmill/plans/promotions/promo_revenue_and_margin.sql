SELECT product_id, referrer, {{day_floor}} AS day_ms, count(*) AS purchase_count,
    sum(retail_price * discount)::BIGINT AS discount_cents,
    sum(retail_price * (100 - discount))::BIGINT AS revenue_cents,
    sum(retail_price * (margin_pct - discount))::BIGINT AS margin_cents,
    count(*) FILTER (retail_price * (margin_pct - discount) < 0) AS loss_count
FROM (SELECT *, {{total_discount}} AS discount FROM activities WHERE action_code = 2)
GROUP BY ALL
