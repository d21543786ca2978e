-- The 20 person rows with the smallest keys.
SELECT * FROM people ORDER BY people_id LIMIT 20
