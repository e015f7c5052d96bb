-- Rows, mean salary and share per raw experience level, with readable names.
WITH l AS (SELECT experience_level, count(*) AS job_count, round(avg(salary_in_usd), 0) AS avg_salary
           FROM salary_records GROUP BY experience_level)
SELECT CASE experience_level WHEN 'EN' THEN 'Entry-level' WHEN 'MI' THEN 'Mid-level'
            WHEN 'SE' THEN 'Senior' WHEN 'EX' THEN 'Executive' ELSE experience_level END AS experience_level,
       job_count::BIGINT AS job_count, avg_salary,
       round(job_count::DOUBLE * 100 / sum(job_count) OVER (), 1) AS pct_of_total,
       (rank() OVER (ORDER BY job_count DESC))::INTEGER AS rank_by_volume
FROM l
