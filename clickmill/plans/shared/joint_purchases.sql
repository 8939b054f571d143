WITH items AS (
    SELECT DISTINCT user_id, product_id, {{day_floor}} AS day_ms FROM activities WHERE action_code = 2
),
buyers AS (SELECT product_id, count(DISTINCT user_id) AS users FROM items GROUP BY ALL),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(DISTINCT user_id) AS pair_buyers
    FROM items a JOIN items b USING (user_id, day_ms)
    WHERE a.product_id < b.product_id
    GROUP BY ALL
)
SELECT pairs.*, a.users AS buyers_a, b.users AS buyers_b,
    pair_buyers * (SELECT count(DISTINCT user_id) FROM items) / (a.users * b.users) AS lift
FROM pairs JOIN buyers a ON a.product_id = product_a JOIN buyers b ON b.product_id = product_b
WHERE pair_buyers >= 2
