-- Typed claims from the valid JSON object messages of 'claims.ingest'.
WITH m AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM claim_messages WHERE topic = 'claims.ingest'),
     d AS (SELECT *, try(decode(value)) AS t FROM m),
     j AS (SELECT *, t::JSON AS doc FROM d WHERE t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT')
SELECT "partition", "offset", "timestamp",
       CASE WHEN json_type(doc, '$.claim_id') = 'VARCHAR' THEN doc ->> '$.claim_id' END AS claim_id,
       CASE WHEN json_type(doc, '$.policy_no') = 'VARCHAR' THEN doc ->> '$.policy_no' END AS policy_no,
       CASE WHEN json_type(doc, '$.people_id') IN ('BIGINT', 'UBIGINT') THEN (doc ->> '$.people_id')::BIGINT END AS people_id,
       CASE WHEN json_type(doc, '$.claim_date') = 'VARCHAR' AND regexp_full_match(doc ->> '$.claim_date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(doc ->> '$.claim_date' AS DATE) END AS claim_date,
       CASE WHEN json_type(doc, '$.reported_at') = 'VARCHAR' THEN try_cast(doc ->> '$.reported_at' AS TIMESTAMPTZ) END AS reported_at,
       CASE WHEN json_type(doc, '$.incident_type') = 'VARCHAR' THEN doc ->> '$.incident_type' END AS incident_type,
       CASE WHEN json_type(doc, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN round((doc ->> '$.amount')::DECIMAL(38, 10), 2)::DECIMAL(18, 2) END AS amount,
       CASE WHEN json_type(doc, '$.currency') = 'VARCHAR' THEN doc ->> '$.currency' END AS currency,
       CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status,
       CASE WHEN json_type(doc, '$.adjuster') = 'VARCHAR' THEN doc ->> '$.adjuster' END AS adjuster
FROM j
