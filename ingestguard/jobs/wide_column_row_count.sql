-- Distinct row keys per table.
SELECT table_name, count(DISTINCT row_key) AS row_count FROM claim_cells GROUP BY table_name
