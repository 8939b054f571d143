WITH texts AS (SELECT *, line_text AS text FROM activity_lines)
SELECT * FROM ({{checked_texts}})
