-- The last message per key in each partition, unless it is a deletion.
WITH m AS (SELECT DISTINCT * FROM claim_messages WHERE key IS NOT NULL),
     l AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn FROM m)
SELECT topic, "partition", key, "offset", "timestamp", value FROM l WHERE rn = 1 AND value IS NOT NULL
