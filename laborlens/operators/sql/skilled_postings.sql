-- Postings with a non-empty skill list, in the columns the matching jobs use.
SELECT job_id, job_title, company, title_category, description, extracted_skills, avg_salary_k,
       experience_level
FROM job_postings WHERE extracted_skills IS NOT NULL AND extracted_skills <> ''
