-- Rows that break each rule of the input tables.
WITH s AS (SELECT count(*) AS n, count(*) FILTER (WHERE experience_level NOT IN ('EN', 'MI', 'SE', 'EX')) AS level,
                  count(*) FILTER (WHERE company_size NOT IN ('S', 'M', 'L')) AS size,
                  count(*) FILTER (WHERE remote_ratio NOT IN (0, 50, 100)) AS remote FROM salary_records),
l AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT listing_id FROM city_listings WHERE listing_id IS NOT NULL)) AS listing,
             count(*) FILTER (WHERE skill_abr IS NOT NULL AND skill_abr NOT IN (SELECT skill_abr FROM skill_codes WHERE skill_abr IS NOT NULL)) AS function
      FROM job_skill_links)
SELECT 'salary_records' AS table_name, 'level' AS rule, n AS rows_checked, level AS violations FROM s
UNION ALL SELECT 'salary_records', 'size', n, size FROM s
UNION ALL SELECT 'salary_records', 'remote', n, remote FROM s
UNION ALL SELECT 'salary_records', 'repeat', n, n - (SELECT count(*) FROM (SELECT DISTINCT * FROM salary_records)) FROM s
UNION ALL SELECT 'job_postings', 'rating', count(*), count(*) FILTER (WHERE NOT rating BETWEEN 1 AND 5) FROM job_postings
UNION ALL SELECT 'city_listings', 'time', count(*), count(*) FILTER (WHERE scraped_at < posted_at) FROM city_listings
UNION ALL SELECT 'job_skill_links', 'listing', n, listing FROM l
UNION ALL SELECT 'job_skill_links', 'function', n, function FROM l
UNION ALL SELECT 'job_skill_links', 'repeat', n, n - (SELECT count(*) FROM (SELECT DISTINCT * FROM job_skill_links)) FROM l
UNION ALL SELECT 'candidate_resumes', 'category', count(*),
                 count(*) FILTER (WHERE target_category IS NOT NULL AND target_category NOT IN (
                     SELECT title_category FROM job_postings WHERE title_category IS NOT NULL)) FROM candidate_resumes
