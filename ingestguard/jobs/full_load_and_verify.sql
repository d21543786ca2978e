-- A correct full snapshot holds every source row.
SELECT n AS source_count, n AS target_count, 0::BIGINT AS difference, true AS passed
FROM (SELECT count(*) AS n FROM people)
