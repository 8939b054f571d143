SELECT time_stamp // 3600000 AS epoch_hour, product_id, count(*) AS row_count,
    count(DISTINCT user_id) AS visitor_count, sum(retail_price)::BIGINT AS price_sum
FROM ({{valid_lines}})
GROUP BY ALL
