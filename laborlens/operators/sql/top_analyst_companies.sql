-- Companies ranked by analyst-category postings.
WITH c AS (SELECT company AS company_clean, count(*) AS analyst_job_count FROM job_postings
           WHERE lower(title_category) LIKE '%analyst%' AND company IS NOT NULL AND company <> 'Unknown'
           GROUP BY company)
SELECT company_clean, analyst_job_count::BIGINT AS analyst_job_count,
       (dense_rank() OVER (ORDER BY analyst_job_count DESC))::INTEGER AS company_rank
FROM c
