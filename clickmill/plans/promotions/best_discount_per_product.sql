WITH levels AS (
    SELECT product_id, {{total_discount}} AS total_discount_pct, count(*) AS view_count,
        count(*) FILTER (action_code = 2) AS purchase_count,
        sum((action_code = 2)::INT * retail_price * (margin_pct - {{total_discount}}))::BIGINT
            AS margin_cents
    FROM activities
    WHERE action_code IN (0, 1, 2)
    GROUP BY ALL
),
winners AS (
    SELECT product_id,
        first(total_discount_pct ORDER BY margin_cents / view_count DESC, total_discount_pct) AS best
    FROM levels
    WHERE view_count >= 20
    GROUP BY ALL
)
SELECT levels.*, margin_cents / view_count AS margin_per_view,
    total_discount_pct IS NOT DISTINCT FROM best AS is_best
FROM levels LEFT JOIN winners USING (product_id)
