-- Row counts of the source and of its warehouse copy; equal counts pass.
SELECT s.n AS source_count, t.n AS target_count, s.n - t.n AS difference, s.n = t.n AS passed
FROM (SELECT count(*) AS n FROM people) s, (SELECT count(*) AS n FROM people_warehouse) t
