WITH viewed AS (
    SELECT *, min(time_stamp) FILTER (action_code = 0) OVER (PARTITION BY product_id, user_id) AS view_ms
    FROM activities
),
carted AS (
    SELECT *, min(time_stamp) FILTER (action_code = 1 AND time_stamp >= view_ms)
        OVER (PARTITION BY product_id, user_id) AS cart_ms
    FROM viewed
)
SELECT product_id,
    count(DISTINCT user_id) FILTER (view_ms IS NOT NULL) AS viewers,
    count(DISTINCT user_id) FILTER (cart_ms IS NOT NULL) AS carters,
    count(DISTINCT user_id) FILTER (action_code = 2 AND time_stamp >= cart_ms) AS buyers,
    count(DISTINCT user_id) FILTER (action_code = 2) - buyers AS other_buyers
FROM carted
GROUP BY product_id
