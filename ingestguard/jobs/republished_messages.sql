-- Values found in two or more messages of the same topic.
WITH m AS (SELECT DISTINCT * FROM claim_messages WHERE value IS NOT NULL)
SELECT topic, value, count(*) AS copies, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM m GROUP BY topic, value HAVING count(*) > 1
