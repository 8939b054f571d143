WITH tagged AS (
    SELECT unnest(map_keys(input_props)) AS prop_key, unnest(map_values(input_props)) AS prop_value, *
    FROM activities
    UNION ALL
    SELECT NULL, NULL, * FROM activities WHERE coalesce(cardinality(input_props), 0) = 0
)
SELECT prop_key, prop_value, {{action_counts}}, count(DISTINCT user_id) AS visitor_count
FROM tagged
GROUP BY ALL
