-- Messages and last offset per topic partition, each message once.
SELECT topic, "partition", count(DISTINCT "offset") AS messages, max("offset") AS last_offset
FROM claim_messages GROUP BY topic, "partition"
