SELECT file_name, count(*) AS line_count,
    count(*) - count(reason) AS valid_count, count(reason) AS invalid_count,
    min(time_stamp) FILTER (reason IS NULL) AS min_time_stamp,
    max(time_stamp) FILTER (reason IS NULL) AS max_time_stamp
FROM ({{checked_lines}})
GROUP BY ALL
