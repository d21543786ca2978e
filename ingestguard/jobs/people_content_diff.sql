-- Keys whose warehouse rows differ from the source row in any of the people columns.
WITH j AS (
  SELECT t.people_id,
         list_value(
           CASE WHEN s.birth_date IS DISTINCT FROM t.birth_date THEN 'birth_date' END,
           CASE WHEN s.city IS DISTINCT FROM t.city THEN 'city' END,
           CASE WHEN s.country_code IS DISTINCT FROM t.country_code THEN 'country_code' END,
           CASE WHEN s.created_at IS DISTINCT FROM t.created_at THEN 'created_at' END,
           CASE WHEN s.email IS DISTINCT FROM t.email THEN 'email' END,
           CASE WHEN s.first_name IS DISTINCT FROM t.first_name THEN 'first_name' END,
           CASE WHEN s.last_name IS DISTINCT FROM t.last_name THEN 'last_name' END,
           CASE WHEN s.phone IS DISTINCT FROM t.phone THEN 'phone' END,
           CASE WHEN s.policy_no IS DISTINCT FROM t.policy_no THEN 'policy_no' END,
           CASE WHEN s.updated_at IS DISTINCT FROM t.updated_at THEN 'updated_at' END) AS d
  FROM people_warehouse t JOIN people s ON s.people_id = t.people_id)
SELECT people_id, list_sort(list_distinct(flatten(list(list_filter(d, lambda x: x IS NOT NULL))))) AS differing_columns,
       count(*) AS target_rows
FROM j GROUP BY people_id
HAVING len(list_sort(list_distinct(flatten(list(list_filter(d, lambda x: x IS NOT NULL)))))) > 0
