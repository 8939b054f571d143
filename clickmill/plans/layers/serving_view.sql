SELECT product_id, referrer, {{day_floor}} AS day_ms, 'batch' AS layer, {{action_counts}}
FROM activities
WHERE time_stamp < epoch_ms(TIMESTAMP '2025-03-31')
GROUP BY ALL
UNION ALL
SELECT product_id, referrer, epoch_hour // 24 * 86400000, 'speed', {{summed_counts}}
FROM hourly_totals
WHERE epoch_hour * 3600000 >= epoch_ms(TIMESTAMP '2025-03-31')
GROUP BY ALL
