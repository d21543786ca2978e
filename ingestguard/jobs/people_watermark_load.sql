-- The warehouse after two loads, the second taking only rows changed after the newest of the first.
WITH changed AS (SELECT * FROM people WHERE updated_at > (SELECT max(updated_at) FROM people_previous))
SELECT *, 2 AS load_number FROM changed
UNION ALL
SELECT *, 1 AS load_number FROM people_previous WHERE people_id NOT IN (SELECT people_id FROM changed)
