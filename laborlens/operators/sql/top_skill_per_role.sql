-- The most listed tool skill of each posting category, with its mean salary.
WITH items AS (SELECT title_category, trim(s) AS skill, avg_salary_k
               FROM job_postings, unnest(string_split(extracted_skills, ',')) AS t(s)
               WHERE extracted_skills IS NOT NULL),
per AS (SELECT title_category, skill, count(*) AS job_count, round(avg(avg_salary_k), 1) AS avg_salary_k
        FROM items WHERE skill <> '' GROUP BY title_category, skill),
ranked AS (SELECT *, row_number() OVER (PARTITION BY title_category ORDER BY job_count DESC, skill ASC) AS rn
           FROM per)
SELECT title_category, skill, job_count::BIGINT AS job_count, avg_salary_k FROM ranked WHERE rn = 1
