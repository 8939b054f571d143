WITH contenders AS (
    SELECT *, true AS was_stored FROM hourly_totals
    UNION ALL BY NAME
    SELECT * EXCLUDE (batch_ms), false AS was_stored FROM state_snapshots
)
SELECT * EXCLUDE (was_stored),
    CASE
        WHEN was_stored THEN 'kept'
        WHEN bool_or(was_stored) OVER (PARTITION BY product_id, referrer, epoch_hour) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM contenders
QUALIFY row_number() OVER (
    PARTITION BY product_id, referrer, epoch_hour
    ORDER BY view_count DESC, cart_count DESC, purchase_count DESC, was_stored DESC
) = 1
