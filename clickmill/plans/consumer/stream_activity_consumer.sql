SELECT product_id, referrer, time_stamp // 3600000 AS epoch_hour, {{action_counts}},
    count(*) AS lake_rows
FROM ({{valid_messages}})
GROUP BY ALL
