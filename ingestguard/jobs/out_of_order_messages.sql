-- Messages earlier than some message at a lower offset of the same partition.
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM claim_messages),
     p AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM m)
SELECT topic, "partition", "offset", "timestamp", prior_max,
       epoch_us(prior_max) - epoch_us("timestamp") AS lag_us
FROM p WHERE "timestamp" < prior_max
