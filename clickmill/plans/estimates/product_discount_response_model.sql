WITH sums AS (
    SELECT product_id, count(*) AS row_count, sum(x) AS sum_x, sum(y) AS sum_y,
        count(*) * sum(x * x) - sum(x) * sum(x) AS spread_x,
        count(*) * sum(y * y) - sum(y) * sum(y) AS spread_y,
        count(*) * sum(x * y) - sum(x) * sum(y) AS spread_xy
    FROM (SELECT *, {{total_discount}} AS x, (action_code = 2)::INT AS y FROM activities)
    WHERE action_code IN (0, 1, 2)
    GROUP BY ALL
)
SELECT product_id, row_count, spread_xy / nullif(spread_x, 0) AS slope,
    (sum_y - slope * sum_x) / row_count AS intercept,
    slope * spread_xy / nullif(spread_y, 0) AS r_squared
FROM sums
