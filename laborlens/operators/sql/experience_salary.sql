-- Mean salary and rows per raw non-NULL experience level.
SELECT experience_level, avg(salary_in_usd) AS avg_salary_usd, count(*)::BIGINT AS job_count
FROM salary_records WHERE experience_level IS NOT NULL GROUP BY experience_level
