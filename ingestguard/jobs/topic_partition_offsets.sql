-- Per topic partition: messages, offset range, missing offsets, null values and keys.
WITH m AS (SELECT DISTINCT * FROM claim_messages)
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE value IS NULL) AS null_values, count(*) FILTER (WHERE key IS NULL) AS null_keys
FROM m GROUP BY topic, "partition"
