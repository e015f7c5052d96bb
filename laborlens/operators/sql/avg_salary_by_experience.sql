-- Plain mean of the per-level mean salaries.
WITH m AS (SELECT upper(experience_level) AS level, avg(salary_in_usd) AS mean FROM salary_records
           GROUP BY upper(experience_level))
SELECT avg(mean) AS avg_salary_by_experience, count(*)::BIGINT AS levels FROM m WHERE mean IS NOT NULL
