-- Row and column counts of the ten input tables.
SELECT 'salary_records' AS table_name, (SELECT count(*) FROM salary_records)::BIGINT AS n_rows,
       (SELECT count(*) FROM (DESCRIBE salary_records))::INTEGER AS n_columns
UNION ALL SELECT 'job_postings', (SELECT count(*) FROM job_postings), (SELECT count(*) FROM (DESCRIBE job_postings))
UNION ALL SELECT 'city_listings', (SELECT count(*) FROM city_listings), (SELECT count(*) FROM (DESCRIBE city_listings))
UNION ALL SELECT 'job_skill_links', (SELECT count(*) FROM job_skill_links), (SELECT count(*) FROM (DESCRIBE job_skill_links))
UNION ALL SELECT 'skill_codes', (SELECT count(*) FROM skill_codes), (SELECT count(*) FROM (DESCRIBE skill_codes))
UNION ALL SELECT 'skill_terms', (SELECT count(*) FROM skill_terms), (SELECT count(*) FROM (DESCRIBE skill_terms))
UNION ALL SELECT 'ai_job_market', (SELECT count(*) FROM ai_job_market), (SELECT count(*) FROM (DESCRIBE ai_job_market))
UNION ALL SELECT 'ai_task_impact', (SELECT count(*) FROM ai_task_impact), (SELECT count(*) FROM (DESCRIBE ai_task_impact))
UNION ALL SELECT 'candidate_resumes', (SELECT count(*) FROM candidate_resumes), (SELECT count(*) FROM (DESCRIBE candidate_resumes))
UNION ALL SELECT 'scraped_postings', (SELECT count(*) FROM scraped_postings), (SELECT count(*) FROM (DESCRIBE scraped_postings))
