SELECT * FROM ({{valid_messages}})
WHERE time_stamp BETWEEN arrival_ms - 5400000 AND arrival_ms + 5400000
