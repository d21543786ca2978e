-- Cells with two or more distinct versions, and the current one.
WITH v AS (SELECT DISTINCT * FROM claim_cells),
     r AS (SELECT *, count(*) OVER w AS versions, row_number() OVER (w ORDER BY ts DESC, seq DESC) AS rn
           FROM v WINDOW w AS (PARTITION BY table_name, row_key, family, qualifier))
SELECT table_name, row_key, family, qualifier, versions, ts AS current_ts, seq AS current_seq, value AS current_value
FROM r WHERE rn = 1 AND versions > 1
