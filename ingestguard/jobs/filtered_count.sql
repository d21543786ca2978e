-- Warehouse rows above the key threshold 14.
SELECT count(*) AS count FROM people_warehouse WHERE people_id > 14
