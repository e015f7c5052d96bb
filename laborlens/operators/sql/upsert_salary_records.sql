-- The current salary table: per record, the row with the latest report.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY reported_at DESC) AS rn FROM salary_records)
WHERE rn = 1
