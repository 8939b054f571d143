SELECT product_id, referrer, {{hour_label}} AS hour_label, {{action_counts}}
FROM ({{valid_lines}})
GROUP BY ALL
ORDER BY ALL
