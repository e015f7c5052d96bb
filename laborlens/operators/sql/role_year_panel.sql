-- Every title for every year from the first to the last, with counts, means, lag and end counts.
WITH bounds AS (SELECT min(work_year) AS lo, max(work_year) AS hi FROM salary_records),
titles AS (SELECT DISTINCT job_title FROM salary_records WHERE job_title IS NOT NULL),
spine AS (SELECT t.job_title, y.work_year FROM titles t, bounds,
          LATERAL (SELECT unnest(range(bounds.lo, bounds.hi + 1)) AS work_year) y),
yearly AS (SELECT job_title, work_year, count(*) AS n, avg(salary_in_usd) AS mean
           FROM salary_records WHERE job_title IS NOT NULL GROUP BY job_title, work_year),
filled AS (SELECT s.job_title, s.work_year, coalesce(y.n, 0) AS postings, y.mean AS avg_salary
           FROM spine s LEFT JOIN yearly y USING (job_title, work_year))
SELECT job_title, work_year::INTEGER AS work_year, postings::BIGINT AS postings, avg_salary,
       (lag(postings) OVER (PARTITION BY job_title ORDER BY work_year))::BIGINT AS prev_postings,
       (first_value(postings) OVER (PARTITION BY job_title ORDER BY work_year))::BIGINT AS first_year_postings,
       (last_value(postings) OVER (PARTITION BY job_title ORDER BY work_year
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))::BIGINT AS last_year_postings
FROM filled
