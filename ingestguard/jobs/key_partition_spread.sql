-- Message keys found in more than one partition of their topic.
WITH m AS (SELECT DISTINCT topic, "partition", "offset", key FROM claim_messages WHERE key IS NOT NULL)
SELECT topic, key, count(DISTINCT "partition") AS partitions, count(*) AS messages
FROM m GROUP BY topic, key HAVING count(DISTINCT "partition") > 1
