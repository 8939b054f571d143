SELECT (arrival_ms // 4000 - slides) * 4000 AS window_start_ms, product_id, {{action_counts}}
FROM (SELECT *, unnest([0, 1, 2]) AS slides FROM ({{valid_messages}}))
GROUP BY ALL
