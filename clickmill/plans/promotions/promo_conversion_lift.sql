WITH sides AS (
    SELECT product_id,
        count(*) FILTER ({{is_promoted}}) AS promo_views,
        count(*) FILTER ({{is_promoted}} AND action_code = 2) AS promo_purchases,
        count(*) FILTER (NOT {{is_promoted}}) AS plain_views,
        count(*) FILTER (NOT {{is_promoted}} AND action_code = 2) AS plain_purchases
    FROM activities
    WHERE action_code IN (0, 1, 2)
    GROUP BY ALL
)
SELECT *,
    promo_purchases / nullif(promo_views, 0) AS promo_rate,
    plain_purchases / nullif(plain_views, 0) AS plain_rate,
    promo_rate / nullif(plain_rate, 0) AS lift
FROM sides
