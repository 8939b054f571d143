WITH covered AS (
    SELECT topic, partition_id, msg_offset, count(*) AS times
    FROM (
        SELECT *, unnest(range(from_offset, until_offset)) AS msg_offset
        FROM (SELECT DISTINCT * FROM offset_log)
    )
    GROUP BY ALL
),
spanned AS (
    SELECT topic, partition_id, unnest(range(min(msg_offset), max(msg_offset) + 1)) AS msg_offset
    FROM covered
    GROUP BY topic, partition_id
),
irregular AS (
    SELECT *, CASE WHEN times IS NULL THEN 'gap' ELSE 'overlap' END AS kind,
        msg_offset - row_number() OVER (
            PARTITION BY topic, partition_id, times IS NULL ORDER BY msg_offset
        ) AS stretch
    FROM spanned LEFT JOIN covered USING (topic, partition_id, msg_offset)
    WHERE times IS DISTINCT FROM 1
)
SELECT topic, partition_id, min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset,
    kind, count(*) AS offset_count
FROM irregular
GROUP BY topic, partition_id, kind, stretch
