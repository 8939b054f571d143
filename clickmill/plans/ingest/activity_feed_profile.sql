SELECT count(*) AS activity_count,
    count(DISTINCT product_id) AS product_count,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT referrer) AS referrer_count,
    count(*) - count(referrer) AS null_referrer_rows,
    count(*) FILTER (action_code NOT IN (0, 1, 2)) AS unknown_code_rows,
    count(*) FILTER (cardinality(input_props) > 0) AS tagged_rows,
    min(time_stamp) AS min_time_stamp,
    max(time_stamp) AS max_time_stamp
FROM activities
