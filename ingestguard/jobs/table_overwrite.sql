-- A full snapshot of the person table.
SELECT * FROM people
