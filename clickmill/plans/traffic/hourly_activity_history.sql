SELECT product_id, referrer, {{hour_floor}} AS hour_ms, {{action_counts}} FROM activities GROUP BY ALL
