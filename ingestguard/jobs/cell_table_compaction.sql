-- The current version (greatest ts, then seq) of every cell of every table.
SELECT table_name, row_key, family, qualifier,
       arg_max(ts, (ts, seq)) AS ts, arg_max(seq, (ts, seq)) AS seq,
       arg_max_null(value, (ts, seq)) AS value
FROM claim_cells GROUP BY table_name, row_key, family, qualifier
