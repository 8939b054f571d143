WITH visits AS (
    SELECT DISTINCT product_id, user_id, {{day_floor}} AS day_ms,
        min({{day_floor}}) OVER (PARTITION BY product_id, user_id) AS first_day_ms
    FROM activities
),
days AS (SELECT DISTINCT product_id, day_ms FROM visits)
SELECT days.*,
    count(*) FILTER (visits.day_ms = days.day_ms) AS day_visitors,
    count(*) FILTER (first_day_ms = days.day_ms) AS new_visitors,
    count(DISTINCT user_id) AS week_visitors
FROM days JOIN visits USING (product_id)
WHERE days.day_ms - visits.day_ms BETWEEN 0 AND 6 * 86400000
GROUP BY ALL
