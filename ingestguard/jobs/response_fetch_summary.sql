-- Per requested page (trimmed, lower-case URL): fetches, successes, failures and distinct bodies.
SELECT lower(trim(url)) AS page_url, count(*) AS fetches,
       count(*) FILTER (WHERE http_status = 200) AS ok_fetches,
       count(*) FILTER (WHERE http_status <> 200) AS failed_fetches,
       count(DISTINCT body) AS distinct_bodies,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(*) FILTER (WHERE http_status = 200) = 0 AS never_ok
FROM claim_responses GROUP BY 1
