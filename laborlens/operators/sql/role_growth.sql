-- Titles ranked by the change in row count between the table's first and last year.
WITH bounds AS (SELECT min(work_year) AS lo, max(work_year) AS hi FROM salary_records),
per_title AS (
    SELECT job_title,
           count(*) FILTER (WHERE work_year = bounds.lo) AS f,
           count(*) FILTER (WHERE work_year = bounds.hi) AS l,
           count(*) AS total
    FROM salary_records, bounds
    WHERE job_title IS NOT NULL
    GROUP BY job_title
)
SELECT job_title,
       f::BIGINT AS first_year_postings,
       l::BIGINT AS last_year_postings,
       (l - f)::BIGINT AS net_growth,
       round((l::DOUBLE / nullif(f, 0) - 1) * 100, 1) AS pct_growth_first_to_last_year,
       (rank() OVER (ORDER BY l - f DESC))::INTEGER AS growth_rank
FROM per_title
WHERE total >= 10
