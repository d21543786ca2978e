-- Message positions exported more than once.
SELECT topic, "partition", "offset", count(*) AS occurrences, count(*) - 1 AS repeats
FROM claim_messages GROUP BY topic, "partition", "offset" HAVING count(*) > 1
