-- Source and warehouse row counts per UTC month of created_at.
WITH s AS (SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS n FROM people GROUP BY 1),
     t AS (SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS n FROM people_warehouse GROUP BY 1)
SELECT coalesce(s.month, t.month) AS month, coalesce(s.n, 0) AS source_count, coalesce(t.n, 0) AS target_count,
       coalesce(s.n, 0) - coalesce(t.n, 0) AS difference, coalesce(s.n, 0) = coalesce(t.n, 0) AS passed
FROM s FULL OUTER JOIN t ON s.month = t.month
