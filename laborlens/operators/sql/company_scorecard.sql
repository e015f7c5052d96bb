-- Postings, mean rating and mean salary per company.
SELECT company, count(*)::BIGINT AS postings, avg(rating) AS avg_rating, avg(avg_salary_k) AS avg_salary_k
FROM job_postings WHERE company IS NOT NULL GROUP BY company
