-- Current cells of 'claims_by_field' that are null or zero-length, with their row's scan number.
WITH c AS (SELECT row_key, family, qualifier, arg_max_null(value, (ts, seq)) AS value, count(*) AS n
           FROM claim_cells WHERE table_name = 'claims_by_field' GROUP BY row_key, family, qualifier),
     o AS (SELECT row_key, row_number() OVER (ORDER BY row_key) AS row_number
           FROM (SELECT DISTINCT row_key FROM claim_cells WHERE table_name = 'claims_by_field'))
SELECT o.row_number, c.row_key, decode(c.family) AS family, decode(c.qualifier) AS qualifier
FROM c JOIN o ON c.row_key = o.row_key
WHERE c.value IS NULL OR octet_length(c.value) = 0
