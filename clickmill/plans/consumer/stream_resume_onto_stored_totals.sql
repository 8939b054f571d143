WITH parts AS (
    SELECT *, false AS streamed FROM hourly_totals
    UNION ALL BY NAME
    SELECT *, true AS streamed FROM ({{resumed_totals}})
)
SELECT product_id, referrer, epoch_hour, {{summed_counts}},
    CASE WHEN bool_and(streamed) THEN 'inserted' WHEN bool_or(streamed) THEN 'updated' ELSE 'kept' END
        AS outcome
FROM parts
GROUP BY ALL
