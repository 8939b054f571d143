WITH touches AS (
    SELECT user_id, time_stamp AS touch_ms, min(referrer) AS touch
    FROM activities
    WHERE referrer <> 'site'
    GROUP BY ALL
),
purchases AS (SELECT * FROM activities WHERE action_code = 2)
SELECT CASE WHEN time_stamp - touch_ms <= 604800000 THEN touch ELSE 'site' END AS credited_referrer,
    {{day_floor}} AS day_ms, count(*) AS purchase_count,
    sum(retail_price * (100 - {{total_discount}}))::BIGINT AS revenue_cents
FROM purchases ASOF LEFT JOIN touches ON purchases.user_id = touches.user_id AND time_stamp >= touch_ms
GROUP BY ALL
