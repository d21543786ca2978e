-- Every person column with suffix _new.
SELECT people_id AS people_id_new, first_name AS first_name_new, last_name AS last_name_new,
       email AS email_new, phone AS phone_new, birth_date AS birth_date_new, city AS city_new,
       country_code AS country_code_new, policy_no AS policy_no_new, created_at AS created_at_new,
       updated_at AS updated_at_new
FROM people
