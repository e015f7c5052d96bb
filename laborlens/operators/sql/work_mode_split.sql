-- Count and share of listings per stored work mode.
WITH m AS (SELECT remote AS work_mode, count(*) AS job_count FROM city_listings
           WHERE remote IS NOT NULL GROUP BY remote)
SELECT work_mode, job_count::BIGINT AS job_count,
       round(job_count::DOUBLE * 100 / sum(job_count) OVER (), 1) AS pct_of_total,
       (rank() OVER (ORDER BY job_count DESC))::INTEGER AS mode_rank
FROM m
