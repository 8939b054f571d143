WITH texts AS (SELECT *, msg_value AS text, epoch_ms(appended_at) AS arrival_ms FROM topic_messages)
SELECT * FROM ({{checked_texts}})
