-- Rows, nulls and zero-length strings of every column of both tables.
SELECT 'people' AS table_name, 'people_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE people_id IS NULL) AS null_count, 0::BIGINT AS empty_count FROM people
UNION ALL
SELECT 'people' AS table_name, 'first_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE first_name IS NULL) AS null_count, count(*) FILTER (WHERE first_name = '')::BIGINT AS empty_count FROM people
UNION ALL
SELECT 'people' AS table_name, 'last_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE last_name IS NULL) AS null_count, count(*) FILTER (WHERE last_name = '')::BIGINT AS empty_count FROM people
UNION ALL
SELECT 'people' AS table_name, 'email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE email IS NULL) AS null_count, count(*) FILTER (WHERE email = '')::BIGINT AS empty_count FROM people
UNION ALL
SELECT 'people' AS table_name, 'phone' AS column_name, count(*) AS rows, count(*) FILTER (WHERE phone IS NULL) AS null_count, count(*) FILTER (WHERE phone = '')::BIGINT AS empty_count FROM people
UNION ALL
SELECT 'people' AS table_name, 'birth_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE birth_date IS NULL) AS null_count, 0::BIGINT AS empty_count FROM people
UNION ALL
SELECT 'people' AS table_name, 'city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE city IS NULL) AS null_count, count(*) FILTER (WHERE city = '')::BIGINT AS empty_count FROM people
UNION ALL
SELECT 'people' AS table_name, 'country_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE country_code IS NULL) AS null_count, count(*) FILTER (WHERE country_code = '')::BIGINT AS empty_count FROM people
UNION ALL
SELECT 'people' AS table_name, 'policy_no' AS column_name, count(*) AS rows, count(*) FILTER (WHERE policy_no IS NULL) AS null_count, count(*) FILTER (WHERE policy_no = '')::BIGINT AS empty_count FROM people
UNION ALL
SELECT 'people' AS table_name, 'created_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE created_at IS NULL) AS null_count, 0::BIGINT AS empty_count FROM people
UNION ALL
SELECT 'people' AS table_name, 'updated_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE updated_at IS NULL) AS null_count, 0::BIGINT AS empty_count FROM people
UNION ALL
SELECT 'people_warehouse' AS table_name, 'people_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE people_id IS NULL) AS null_count, 0::BIGINT AS empty_count FROM people_warehouse
UNION ALL
SELECT 'people_warehouse' AS table_name, 'first_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE first_name IS NULL) AS null_count, count(*) FILTER (WHERE first_name = '')::BIGINT AS empty_count FROM people_warehouse
UNION ALL
SELECT 'people_warehouse' AS table_name, 'last_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE last_name IS NULL) AS null_count, count(*) FILTER (WHERE last_name = '')::BIGINT AS empty_count FROM people_warehouse
UNION ALL
SELECT 'people_warehouse' AS table_name, 'email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE email IS NULL) AS null_count, count(*) FILTER (WHERE email = '')::BIGINT AS empty_count FROM people_warehouse
UNION ALL
SELECT 'people_warehouse' AS table_name, 'phone' AS column_name, count(*) AS rows, count(*) FILTER (WHERE phone IS NULL) AS null_count, count(*) FILTER (WHERE phone = '')::BIGINT AS empty_count FROM people_warehouse
UNION ALL
SELECT 'people_warehouse' AS table_name, 'birth_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE birth_date IS NULL) AS null_count, 0::BIGINT AS empty_count FROM people_warehouse
UNION ALL
SELECT 'people_warehouse' AS table_name, 'city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE city IS NULL) AS null_count, count(*) FILTER (WHERE city = '')::BIGINT AS empty_count FROM people_warehouse
UNION ALL
SELECT 'people_warehouse' AS table_name, 'country_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE country_code IS NULL) AS null_count, count(*) FILTER (WHERE country_code = '')::BIGINT AS empty_count FROM people_warehouse
UNION ALL
SELECT 'people_warehouse' AS table_name, 'policy_no' AS column_name, count(*) AS rows, count(*) FILTER (WHERE policy_no IS NULL) AS null_count, count(*) FILTER (WHERE policy_no = '')::BIGINT AS empty_count FROM people_warehouse
UNION ALL
SELECT 'people_warehouse' AS table_name, 'created_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE created_at IS NULL) AS null_count, 0::BIGINT AS empty_count FROM people_warehouse
UNION ALL
SELECT 'people_warehouse' AS table_name, 'updated_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE updated_at IS NULL) AS null_count, 0::BIGINT AS empty_count FROM people_warehouse
UNION ALL
SELECT 'people_warehouse' AS table_name, 'load_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE load_id IS NULL) AS null_count, 0::BIGINT AS empty_count FROM people_warehouse
UNION ALL
SELECT 'people_warehouse' AS table_name, 'load_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE load_date IS NULL) AS null_count, 0::BIGINT AS empty_count FROM people_warehouse
