WITH batched AS (
    SELECT *, min(msg_offset) OVER batch AS from_offset, max(msg_offset) OVER batch + 1 AS until_offset
    FROM ({{checked_messages}})
    WINDOW batch AS (PARTITION BY topic, partition_id, arrival_ms // 4000)
)
SELECT topic, partition_id, msg_offset, time_stamp, product_id, user_id,
    list_sort(map_entries(map_concat(input_props, MAP {
        'topic': topic,
        'kafkaPartition': partition_id::VARCHAR,
        'fromOffset': from_offset::VARCHAR,
        'untilOffset': until_offset::VARCHAR
    }))) AS input_props
FROM batched
WHERE reason IS NULL
