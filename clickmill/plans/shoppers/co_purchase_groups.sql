WITH RECURSIVE ties AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS other_id
    FROM ({{joint_purchases}})
    WHERE pair_buyers * 100 >= buyers_a * 3 AND pair_buyers * 100 >= buyers_b * 3
),
reached AS (
    SELECT DISTINCT product_id, product_id AS origin_id FROM activities WHERE action_code = 2
    UNION
    SELECT other_id, origin_id FROM reached JOIN ties USING (product_id) WHERE origin_id < other_id
),
grouped AS (SELECT product_id, min(origin_id) AS group_id FROM reached GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
