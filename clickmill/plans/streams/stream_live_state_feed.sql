-- No key idles out by the wall clock while an archive is read.
SELECT product_id, referrer, time_stamp // 3600000 AS epoch_hour, {{action_counts}}
FROM ({{valid_messages}})
GROUP BY ALL
