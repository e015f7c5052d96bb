-- Rows per year and raw experience level.
SELECT work_year::INTEGER AS work_year, experience_level, count(*)::BIGINT AS job_count
FROM salary_records GROUP BY work_year, experience_level
