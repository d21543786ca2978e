-- Row numbers of 'claims_by_field' in unsigned byte order of the row keys.
SELECT row_key, row_number() OVER (ORDER BY row_key) AS row_number
FROM (SELECT DISTINCT row_key FROM claim_cells WHERE table_name = 'claims_by_field')
