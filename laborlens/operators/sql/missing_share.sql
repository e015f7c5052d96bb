-- NULL share of every posting column that has any NULL.
WITH m AS (
  SELECT 'job_id' AS column_name, avg((job_id IS NULL)::INT) AS missing_share FROM job_postings
  UNION ALL SELECT 'job_title', avg((job_title IS NULL)::INT) FROM job_postings
  UNION ALL SELECT 'title_category', avg((title_category IS NULL)::INT) FROM job_postings
  UNION ALL SELECT 'company', avg((company IS NULL)::INT) FROM job_postings
  UNION ALL SELECT 'rating', avg((rating IS NULL)::INT) FROM job_postings
  UNION ALL SELECT 'description', avg((description IS NULL)::INT) FROM job_postings
  UNION ALL SELECT 'extracted_skills', avg((extracted_skills IS NULL)::INT) FROM job_postings
  UNION ALL SELECT 'avg_salary_k', avg((avg_salary_k IS NULL)::INT) FROM job_postings
  UNION ALL SELECT 'experience_level', avg((experience_level IS NULL)::INT) FROM job_postings
  UNION ALL SELECT 'state', avg((state IS NULL)::INT) FROM job_postings
  UNION ALL SELECT 'posted_at', avg((posted_at IS NULL)::INT) FROM job_postings)
SELECT column_name, missing_share::DOUBLE AS missing_share FROM m WHERE missing_share > 0
