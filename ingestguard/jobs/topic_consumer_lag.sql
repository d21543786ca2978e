-- Latest commit per group and partition against the messages of that partition.
WITH m AS (SELECT DISTINCT topic, "partition", "offset" FROM claim_messages),
     c AS (SELECT * FROM consumer_offsets QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, "partition"
           ORDER BY committed_at DESC, committed_offset DESC NULLS LAST) = 1),
     p AS (SELECT topic, "partition" FROM m UNION SELECT topic, "partition" FROM consumer_offsets),
     g AS (SELECT DISTINCT consumer_group, topic FROM consumer_offsets)
SELECT g.consumer_group, g.topic, p."partition", any_value(c.committed_offset) AS committed_offset,
       any_value(c.committed_at) AS committed_at, max(m."offset") AS latest_offset,
       max(m."offset") + 1 - any_value(c.committed_offset) AS lag,
       count(m."offset") FILTER (c.committed_offset IS NULL OR m."offset" >= c.committed_offset) AS unread_messages
FROM g JOIN p USING (topic)
LEFT JOIN c ON c.consumer_group = g.consumer_group AND c.topic = g.topic AND c."partition" = p."partition"
LEFT JOIN m ON m.topic = g.topic AND m."partition" = p."partition"
GROUP BY ALL
