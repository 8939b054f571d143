WITH hours AS (
    SELECT *, epoch_hour * 3600000 AS time_stamp, time_stamp < epoch_ms(TIMESTAMP '2025-03-31') AS closed
    FROM hourly_totals
)
SELECT product_id, referrer,
    CASE WHEN closed THEN 'day' ELSE 'hour' END AS grain,
    CASE WHEN closed THEN {{day_floor}} ELSE time_stamp END AS period_ms,
    {{summed_counts}}, count(*) AS hour_rows
FROM hours
GROUP BY ALL
