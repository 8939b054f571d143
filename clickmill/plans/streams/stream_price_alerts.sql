SELECT topic, partition_id, msg_offset, product_id, user_id, retail_price, list_price,
    CASE
        WHEN retail_price < list_price THEN 'underpriced'
        WHEN retail_price > list_price THEN 'overpriced'
        ELSE 'unlisted'
    END AS alert
FROM ({{valid_messages}}) LEFT JOIN products USING (product_id)
WHERE action_code IN (1, 2) AND retail_price IS DISTINCT FROM list_price
