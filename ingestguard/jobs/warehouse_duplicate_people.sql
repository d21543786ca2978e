-- Keys found two or more times in the warehouse copy.
SELECT people_id, count(*) AS occurrences, count(*) - 1 AS repeats
FROM people_warehouse WHERE people_id IS NOT NULL GROUP BY people_id HAVING count(*) > 1
