SELECT product_id, {{day_floor}} AS day_ms,
    count(*) FILTER (action_code = 0) AS exclusive_views,
    count(*) FILTER (action_code IN (0, 1, 2)) AS strict_views,
    count(*) FILTER (action_code >= 0) AS nonneg_views,
    count(*) AS all_views,
    list_sort(coalesce(list(DISTINCT action_code) FILTER (action_code NOT IN (0, 1, 2)), []))
        AS unknown_codes
FROM activities
GROUP BY ALL
