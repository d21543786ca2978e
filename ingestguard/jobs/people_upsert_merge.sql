-- Source rows win; keys only the warehouse has keep their current copy.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY people_id
                     ORDER BY updated_at DESC NULLS LAST, load_id DESC NULLS LAST, load_date DESC NULLS LAST,
                              first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, email ASC NULLS FIRST,
                              phone ASC NULLS FIRST, birth_date ASC NULLS FIRST, city ASC NULLS FIRST,
                              country_code ASC NULLS FIRST, policy_no ASC NULLS FIRST,
                              created_at ASC NULLS FIRST) AS rn
                 FROM people_warehouse WHERE people_id IS NOT NULL) WHERE rn = 1)
SELECT people_id, first_name, last_name, email, phone, birth_date, city, country_code, policy_no,
       created_at, updated_at, 'source' AS origin FROM people
UNION ALL
SELECT people_id, first_name, last_name, email, phone, birth_date, city, country_code, policy_no,
       created_at, updated_at, 'target' FROM cur WHERE people_id NOT IN (SELECT people_id FROM people)
