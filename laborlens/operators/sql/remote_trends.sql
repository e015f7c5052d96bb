-- Mean remote ratio and rows per year and role.
SELECT work_year::INTEGER AS work_year, role, avg(remote_ratio) AS avg_remote_ratio, count(*)::BIGINT AS job_count
FROM salary_records GROUP BY work_year, role
