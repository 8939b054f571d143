SELECT product_id, referrer, {{hour_label}} AS hour_label,
    count(DISTINCT user_id) AS visitor_count, count(*) AS activity_count
FROM activities
GROUP BY ALL
