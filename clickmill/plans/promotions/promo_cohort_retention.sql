WITH purchases AS (
    SELECT user_id, time_stamp AS bought_ms, {{total_discount}} > 0 AS discounted,
        min(time_stamp) OVER (PARTITION BY user_id) AS time_stamp
    FROM activities
    WHERE action_code = 2
),
buyers AS (
    SELECT user_id, {{day_floor}} AS cohort_day_ms, bool_or(discounted) AS won_by_discount
    FROM purchases
    WHERE bought_ms = time_stamp
    GROUP BY ALL
),
cohorts AS (SELECT cohort_day_ms, won_by_discount, count(*) AS cohort_size FROM buyers GROUP BY ALL)
SELECT cohort_day_ms, won_by_discount, (bought_ms - time_stamp) // 604800000 AS week_no,
    count(DISTINCT user_id) AS buyer_count, cohort_size,
    count(DISTINCT user_id) / cohort_size AS retention
FROM purchases JOIN buyers USING (user_id) JOIN cohorts USING (cohort_day_ms, won_by_discount)
GROUP BY cohort_day_ms, won_by_discount, week_no, cohort_size
