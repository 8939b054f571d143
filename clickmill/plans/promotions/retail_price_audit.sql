WITH judged AS (
    SELECT *, {{price_ceiling}} AS price_ceiling,
        CASE
            WHEN retail_price NOT BETWEEN 1 AND price_ceiling THEN 'out_of_range'
            WHEN list_price IS NULL THEN 'unlisted'
            WHEN retail_price <> list_price THEN 'off_list'
        END AS problem
    FROM activities LEFT JOIN products USING (product_id)
)
SELECT product_id, retail_price, list_price, price_ceiling, problem,
    count(*) AS activity_count, count(*) FILTER (action_code = 2) AS purchase_count
FROM judged
WHERE problem IS NOT NULL
GROUP BY ALL
