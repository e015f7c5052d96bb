-- Locations of the salary ranking in pay quartile 1, ranks unchanged.
SELECT * FROM (
WITH s AS (SELECT company_location, count(*) AS job_count, round(avg(salary_in_usd), 0) AS avg_salary,
                  round(min(salary_in_usd)::DOUBLE, 0) AS min_salary, round(max(salary_in_usd)::DOUBLE, 0) AS max_salary
           FROM salary_records GROUP BY company_location HAVING count(*) >= 5)
SELECT company_location, job_count::BIGINT AS job_count, avg_salary, min_salary, max_salary,
       (rank() OVER (ORDER BY avg_salary DESC NULLS LAST))::INTEGER AS salary_rank,
       (ntile(4) OVER (ORDER BY avg_salary DESC NULLS LAST, company_location ASC))::INTEGER AS salary_quartile
FROM s
) WHERE salary_quartile IN (1)
