-- Every message of topic 'claims.ingest' once; exported copies are identical rows.
SELECT DISTINCT * FROM claim_messages WHERE topic = 'claims.ingest'
