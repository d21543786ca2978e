-- Messages and value bytes per topic per UTC hour.
WITH m AS (SELECT DISTINCT * FROM claim_messages)
SELECT topic, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour, count(*) AS messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes
FROM m GROUP BY 1, 2
