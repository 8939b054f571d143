SELECT product_id, referrer, time_stamp // 3600000 AS epoch_hour, {{action_counts}}
FROM activities
WHERE {{day_floor}} = epoch_ms(TIMESTAMP '2025-03-30') AND referrer IS NOT NULL
GROUP BY ALL
