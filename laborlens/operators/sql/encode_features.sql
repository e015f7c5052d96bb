-- Ordinal encodings of level and size and a full-remote flag for every row.
SELECT record_id, reported_at, work_year::INTEGER AS work_year, salary_in_usd, remote_ratio::INTEGER AS remote_ratio,
       (CASE experience_level WHEN 'EN' THEN 1 WHEN 'MI' THEN 2 WHEN 'SE' THEN 3 WHEN 'EX' THEN 4 END)::INTEGER AS experience_rank,
       (CASE company_size WHEN 'S' THEN 1 WHEN 'M' THEN 2 WHEN 'L' THEN 3 END)::INTEGER AS company_size_rank,
       (CASE WHEN remote_ratio = 100 THEN 1 ELSE 0 END)::INTEGER AS is_remote
FROM salary_records
