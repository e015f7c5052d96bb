-- Salary measures for every combination of year, level and size slicers.
WITH s AS (SELECT work_year, upper(experience_level) AS experience_level, upper(company_size) AS company_size,
                  salary_in_usd FROM salary_records)
SELECT work_year::INTEGER AS work_year, experience_level, company_size,
       grouping(work_year) = 1 AS year_all, grouping(experience_level) = 1 AS level_all,
       grouping(company_size) = 1 AS size_all,
       count(*)::BIGINT AS total_postings, avg(salary_in_usd) AS avg_salary,
       quantile_cont(salary_in_usd, 0.5) AS median_salary, quantile_cont(salary_in_usd, 0.25) AS salary_p25,
       quantile_cont(salary_in_usd, 0.75) AS salary_p75
FROM s GROUP BY CUBE (work_year, experience_level, company_size)
