-- Exact row count of the warehouse copy.
SELECT count(*) AS count FROM people_warehouse
