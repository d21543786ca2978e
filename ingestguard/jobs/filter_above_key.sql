-- Warehouse rows above the key threshold 14, repeated rows kept.
SELECT * FROM people_warehouse WHERE people_id > 14
