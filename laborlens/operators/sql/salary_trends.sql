-- Mean salary and rows per year and role.
SELECT work_year::INTEGER AS work_year, role, avg(salary_in_usd) AS avg_salary_usd, count(*)::BIGINT AS job_count
FROM salary_records GROUP BY work_year, role
