-- Runs of equal status in each claim's valid messages, ordered by time and place in the topic.
WITH m AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM claim_messages WHERE topic = 'claims.ingest'),
     d AS (SELECT *, try(decode(value)) AS t FROM m),
     j AS (SELECT *, t::JSON AS doc FROM d WHERE t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT'),
     c AS (SELECT doc ->> '$.claim_id' AS claim_id,
                  CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status,
                  "timestamp", "partition", "offset",
                  row_number() OVER (PARTITION BY doc ->> '$.claim_id' ORDER BY "timestamp", "partition", "offset") AS n
           FROM j WHERE json_type(doc, '$.claim_id') = 'VARCHAR'),
     s AS (SELECT c.*, coalesce(c.status IS DISTINCT FROM p.status OR p.n IS NULL, true) AS starts
           FROM c LEFT JOIN c p ON p.claim_id = c.claim_id AND p.n = c.n - 1),
     v AS (SELECT *, sum(starts::INT) OVER (PARTITION BY claim_id ORDER BY n) AS version FROM s),
     g AS (SELECT claim_id, version::BIGINT AS version, any_value(status) AS status, min("timestamp") AS valid_from, count(*) AS messages
           FROM v GROUP BY ALL)
SELECT claim_id, version, status, valid_from,
       lead(valid_from) OVER (PARTITION BY claim_id ORDER BY version) AS valid_to, messages
FROM g
