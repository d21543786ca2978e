-- Per load batch: rows, null keys, greatest lag in days and rows more than 7 days late.
SELECT load_id, load_date, count(*) AS rows,
       count(*) FILTER (WHERE people_id IS NULL) AS null_keys,
       max(datediff('day', (updated_at AT TIME ZONE 'UTC')::DATE, load_date))::INTEGER AS max_lag_days,
       count(*) FILTER (WHERE datediff('day', (updated_at AT TIME ZONE 'UTC')::DATE, load_date) > 7) AS late_rows
FROM people_warehouse GROUP BY load_id, load_date
