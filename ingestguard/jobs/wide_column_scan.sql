-- One row per row key of 'claims_by_field' with the current value of each cell, sorted by family and qualifier.
WITH c AS (SELECT row_key, family, qualifier, arg_max_null(value, (ts, seq)) AS value
           FROM claim_cells WHERE table_name = 'claims_by_field' GROUP BY row_key, family, qualifier)
SELECT row_key, list({'family': family, 'qualifier': qualifier, 'value': value} ORDER BY family, qualifier) AS cells
FROM c GROUP BY row_key
