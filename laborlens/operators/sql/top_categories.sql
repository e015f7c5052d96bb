-- The ten most frequent job titles.
WITH c AS (SELECT job_title, count(*) AS n FROM salary_records WHERE job_title IS NOT NULL GROUP BY job_title),
r AS (SELECT (row_number() OVER (ORDER BY n DESC, job_title ASC))::INTEGER AS position, job_title, n::BIGINT AS count FROM c)
SELECT * FROM r WHERE position <= 10
