-- Every row of the warehouse copy.
SELECT * FROM people_warehouse
