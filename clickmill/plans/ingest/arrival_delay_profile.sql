SELECT topic, arrival_ms // 3600000 * 3600000 AS arrival_hour_ms,
    count(*) FILTER (delay < 0) AS early_count,
    count(*) FILTER (delay BETWEEN 0 AND 4000) AS prompt_count,
    count(*) FILTER (delay BETWEEN 4001 AND 5400000) AS delayed_count,
    count(*) FILTER (delay > 5400000) AS overdue_count,
    max(delay) AS max_delay_ms
FROM (SELECT *, arrival_ms - time_stamp AS delay FROM ({{valid_messages}}))
GROUP BY ALL
