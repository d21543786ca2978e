-- The person rows above the key threshold 14.
SELECT * FROM people WHERE people_id > 14
