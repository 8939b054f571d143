SELECT product_id, referrer, time_stamp // 3600000 AS epoch_hour,
    count(*) AS view_count,
    count(*) FILTER (action_code = 1) AS cart_count,
    count(*) FILTER (action_code = 2) AS purchase_count
FROM activities
GROUP BY ALL
