SELECT product_id, referrer, time_stamp // 3600000 AS epoch_hour, {{action_counts}}
FROM ({{valid_messages}})
WHERE {{day_floor}} = epoch_ms(TIMESTAMP '2025-03-31')
GROUP BY ALL
UNION ALL BY NAME
SELECT * FROM hourly_totals WHERE epoch_hour // 24 * 86400000 <> epoch_ms(TIMESTAMP '2025-03-31')
