-- The whole person table.
SELECT * FROM people
