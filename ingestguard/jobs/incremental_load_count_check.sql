-- Row counts above the key threshold 14 on both sides.
SELECT s.n AS source_count, t.n AS target_count, s.n - t.n AS difference, s.n = t.n AS passed
FROM (SELECT count(*) AS n FROM people WHERE people_id > 14) s,
     (SELECT count(*) AS n FROM people_warehouse WHERE people_id > 14) t
