WITH sources AS (
    SELECT product_id, referrer, time_stamp, action_code, false AS landed FROM activities
    UNION ALL
    SELECT product_id, referrer, time_stamp, action_code, true FROM ({{valid_lines}})
)
SELECT product_id, referrer, {{day_floor}} AS day_ms, {{action_counts}},
    CASE WHEN bool_and(landed) THEN 'inserted' WHEN bool_or(landed) THEN 'updated' ELSE 'kept' END
        AS outcome
FROM sources
GROUP BY ALL
