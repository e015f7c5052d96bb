-- Mean salary and rows per company location.
SELECT company_location, avg(salary_in_usd) AS avg_salary_usd, count(*)::BIGINT AS job_count
FROM salary_records GROUP BY company_location
