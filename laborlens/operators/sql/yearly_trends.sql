-- Rows, mean salary and mean remote ratio per year.
SELECT work_year::INTEGER AS work_year, count(*)::BIGINT AS postings, avg(salary_in_usd) AS avg_salary,
       avg(remote_ratio) AS avg_remote_ratio
FROM salary_records GROUP BY work_year
