SELECT product_id, referrer, {{hour_label}} AS hour_label,
    count(*) AS record_count, sum(retail_price)::BIGINT AS price_sum
FROM activities
GROUP BY ALL
