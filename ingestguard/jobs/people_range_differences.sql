-- Keys whose rows differ between source and warehouse copy, in number or in any column.
WITH s AS (SELECT people_id, count(*) AS n, list_sort(list(struct_pack(first_name, last_name, email, phone, birth_date, city,
                  country_code, policy_no, created_at, updated_at)::VARCHAR)) AS content FROM people GROUP BY people_id),
     t AS (SELECT people_id, count(*) AS n, list_sort(list(struct_pack(first_name, last_name, email, phone, birth_date, city,
                  country_code, policy_no, created_at, updated_at)::VARCHAR)) AS content FROM people_warehouse GROUP BY people_id)
SELECT coalesce(s.people_id, t.people_id) AS people_id, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
       CASE WHEN t.n IS NULL THEN 'missing' WHEN s.n IS NULL THEN 'extra' WHEN s.n <> t.n THEN 'repeated' ELSE 'changed' END AS problem
FROM s FULL OUTER JOIN t ON s.people_id IS NOT DISTINCT FROM t.people_id
WHERE s.n IS DISTINCT FROM t.n OR s.content IS DISTINCT FROM t.content
