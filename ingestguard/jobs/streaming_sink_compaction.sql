-- The latest state of each claim, with its messages added up over all batches.
WITH b AS (SELECT DISTINCT * FROM claim_state_batches)
SELECT claim_id, status, policy_no, "timestamp", "partition", "offset",
       CAST(sum(messages) OVER (PARTITION BY claim_id) AS BIGINT) AS messages,
       max(batch_id) OVER (PARTITION BY claim_id) AS batch_id
FROM b QUALIFY row_number() OVER (PARTITION BY claim_id
     ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, b.batch_id DESC) = 1
