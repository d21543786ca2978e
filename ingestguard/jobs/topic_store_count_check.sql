-- Messages of 'claims.ingest' with a value against distinct row keys of 'claims_ingest'.
WITH s AS (SELECT count(*) AS n FROM (SELECT DISTINCT "partition", "offset" FROM claim_messages
                                      WHERE topic = 'claims.ingest' AND value IS NOT NULL)),
     t AS (SELECT count(DISTINCT row_key) AS n FROM claim_cells WHERE table_name = 'claims_ingest')
SELECT s.n AS source_count, t.n AS target_count, s.n - t.n AS difference, s.n = t.n AS passed FROM s, t
