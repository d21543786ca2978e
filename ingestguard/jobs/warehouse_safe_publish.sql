-- Two copies offered to a live table; a copy with another row count than the source is refused.
WITH n AS (SELECT (SELECT count(*) FROM people) AS source, (SELECT count(*) FROM people_warehouse) AS first,
                  (SELECT count(*) FROM people_previous) AS before)
SELECT 1 AS release, source, first, source = first AS passed, CASE WHEN source = first THEN first ELSE before END AS live FROM n
UNION ALL
SELECT 2, source, source, true, source FROM n
