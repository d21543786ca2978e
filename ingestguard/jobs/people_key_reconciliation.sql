-- Keys missing from, extra in, or repeated in the warehouse copy; null target keys once.
WITH s AS (SELECT people_id, count(*) AS source_rows FROM people GROUP BY people_id),
     t AS (SELECT people_id, count(*) AS target_rows FROM people_warehouse
           WHERE people_id IS NOT NULL GROUP BY people_id),
     j AS (SELECT coalesce(s.people_id, t.people_id) AS people_id,
                  coalesce(source_rows, 0) AS source_rows, coalesce(target_rows, 0) AS target_rows
           FROM s FULL OUTER JOIN t ON s.people_id = t.people_id)
SELECT people_id,
       CASE WHEN target_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra' ELSE 'repeated' END AS issue,
       source_rows, target_rows
FROM j WHERE target_rows = 0 OR source_rows = 0 OR target_rows > 1
UNION ALL
SELECT NULL, 'null_key', 0, count(*) FROM people_warehouse WHERE people_id IS NULL HAVING count(*) > 0
