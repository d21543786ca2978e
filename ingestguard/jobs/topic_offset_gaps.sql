-- Runs of absent offsets between present ones in each topic partition.
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM claim_messages),
     l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS gap_size
FROM l WHERE "offset" - prev > 1
