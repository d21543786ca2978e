-- The latest valid JSON object message of each claim on 'claims.ingest', with its message count.
WITH m AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM claim_messages WHERE topic = 'claims.ingest'),
     d AS (SELECT *, try(decode(value)) AS t FROM m),
     j AS (SELECT *, t::JSON AS doc FROM d WHERE t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT'),
     c AS (SELECT CASE WHEN json_type(doc, '$.claim_id') = 'VARCHAR' THEN doc ->> '$.claim_id' END AS claim_id,
                  CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status,
                  CASE WHEN json_type(doc, '$.policy_no') = 'VARCHAR' THEN doc ->> '$.policy_no' END AS policy_no,
                  "timestamp", "partition", "offset" FROM j)
SELECT claim_id,
       arg_max_null(status, ("timestamp", "partition", "offset")) AS status,
       arg_max_null(policy_no, ("timestamp", "partition", "offset")) AS policy_no,
       max("timestamp") AS "timestamp",
       arg_max("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_max("offset", ("timestamp", "partition", "offset")) AS "offset",
       count(*) AS messages
FROM c WHERE claim_id IS NOT NULL GROUP BY claim_id
