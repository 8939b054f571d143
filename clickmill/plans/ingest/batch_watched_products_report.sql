SELECT product_id, referrer, {{hour_label}} AS hour_label,
    count(*) FILTER (action_code >= 0) AS view_count,
    count(*) FILTER (action_code = 1) AS cart_count,
    count(*) FILTER (action_code = 2) AS purchase_count
FROM ({{valid_lines}})
WHERE product_id IN (1001, 1002)
GROUP BY ALL
ORDER BY ALL
