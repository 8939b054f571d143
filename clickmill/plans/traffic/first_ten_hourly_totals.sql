WITH report AS (
    SELECT product_id, referrer, {{hour_label}} AS hour_label, {{action_counts}}
    FROM activities
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY product_id, referrer NULLS FIRST, hour_label))::INT AS row_no, *
FROM report
QUALIFY row_no <= 10
