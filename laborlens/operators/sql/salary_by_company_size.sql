-- Rows and mean salary per raw company size, ranked by the mean.
WITH s AS (SELECT company_size, count(*) AS job_count, round(avg(salary_in_usd), 0) AS avg_salary
           FROM salary_records GROUP BY company_size)
SELECT CASE company_size WHEN 'S' THEN 'Small' WHEN 'M' THEN 'Medium' WHEN 'L' THEN 'Large'
            ELSE company_size END AS company_size,
       job_count::BIGINT AS job_count, avg_salary,
       (rank() OVER (ORDER BY avg_salary DESC NULLS LAST))::INTEGER AS salary_rank
FROM s
