WITH hours AS (
    SELECT product_id, {{hour_floor}} AS hour_ms, count(*) AS view_count
    FROM activities
    WHERE action_code IN (0, 1, 2)
    GROUP BY ALL
),
compared AS (
    SELECT now.*, coalesce(sum(earlier.view_count), 0)::BIGINT AS baseline_views
    FROM hours now
    LEFT JOIN hours earlier
        ON earlier.product_id = now.product_id
        AND earlier.hour_ms % 86400000 = now.hour_ms % 86400000
        AND now.hour_ms - earlier.hour_ms BETWEEN 86400000 AND 7 * 86400000
    GROUP BY ALL
)
SELECT *, 7 * view_count / nullif(baseline_views, 0) AS ratio
FROM compared
WHERE hour_ms >= epoch_ms(TIMESTAMP '2025-03-10') AND hour_ms < epoch_ms(TIMESTAMP '2025-03-31')
    AND view_count >= 5 AND 7 * view_count > 3 * baseline_views
