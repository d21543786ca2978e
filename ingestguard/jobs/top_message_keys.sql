-- The ten heaviest keys per topic, ties by key bytes; share over all messages of the topic.
WITH m AS (SELECT DISTINCT * FROM claim_messages),
     tot AS (SELECT topic, count(*) AS total FROM m GROUP BY topic),
     k AS (SELECT topic, key, count(*) AS messages FROM m WHERE key IS NOT NULL GROUP BY topic, key),
     r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY messages DESC, key ASC) AS rank FROM k)
SELECT r.topic, r.rank::INTEGER AS rank, r.key, r.messages, r.messages / tot.total AS share
FROM r JOIN tot ON r.topic = tot.topic WHERE r.rank <= 10
