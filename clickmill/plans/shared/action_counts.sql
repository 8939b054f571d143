count(*) FILTER (action_code IN (0, 1, 2)) AS view_count,
count(*) FILTER (action_code = 1) AS cart_count,
count(*) FILTER (action_code = 2) AS purchase_count
