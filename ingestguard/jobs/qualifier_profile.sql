-- Per table and column of the current cells: rows having it, and null, empty, blank and 'null' cells.
WITH c AS (SELECT table_name, row_key, family, qualifier, arg_max_null(value, (ts, seq)) AS value
           FROM claim_cells GROUP BY table_name, row_key, family, qualifier)
SELECT table_name, decode(family) AS family, decode(qualifier) AS qualifier,
       count(DISTINCT row_key) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS null_cells,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_cells,
       count(*) FILTER (WHERE octet_length(value) > 0 AND regexp_full_match(coalesce(try(decode(value)), 'x'),
           '[\x{0009}-\x{000d}\x{0020}\x{0085}\x{00a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS blank_cells,
       count(*) FILTER (WHERE value = 'null'::BLOB) AS null_text_cells
FROM c GROUP BY 1, 2, 3
