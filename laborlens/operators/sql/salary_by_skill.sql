-- Salary statistics per listed tool skill with at least 10 items.
WITH items AS (SELECT trim(s) AS skill, avg_salary_k
               FROM job_postings, unnest(string_split(extracted_skills, ',')) AS t(s)
               WHERE extracted_skills IS NOT NULL),
stats AS (SELECT skill, count(*) AS job_count, round(avg(avg_salary_k), 1) AS avg_salary_k,
                 round(min(avg_salary_k), 1) AS min_salary_k, round(max(avg_salary_k), 1) AS max_salary_k
          FROM items WHERE skill <> '' GROUP BY skill HAVING count(*) >= 10)
SELECT skill, job_count::BIGINT AS job_count, avg_salary_k, min_salary_k, max_salary_k,
       (rank() OVER (ORDER BY avg_salary_k DESC NULLS LAST))::INTEGER AS salary_rank
FROM stats
