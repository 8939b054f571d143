SELECT product_id, referrer, {{day_floor}} AS day_ms, {{action_counts}},
    count(DISTINCT user_id) AS visitor_count
FROM activities
GROUP BY ALL
