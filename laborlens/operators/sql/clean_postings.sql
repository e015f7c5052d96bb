-- Postings with the most frequent spelling of each category, company and state, and clean skill lists.
WITH base AS (
  SELECT * REPLACE (
    nullif(trim(title_category, ' '), '') AS title_category, nullif(trim(state, ' '), '') AS state,
    CASE WHEN lower(coalesce(nullif(trim(company, ' '), ''), 'unknown')) = 'unknown' THEN 'Unknown'
         ELSE trim(company, ' ') END AS company)
  FROM job_postings),
title_category_n AS (SELECT title_category AS v, count(*) AS n FROM base WHERE title_category IS NOT NULL GROUP BY 1),
title_category_s AS (SELECT v AS title_category, first_value(v) OVER (PARTITION BY lower(v) ORDER BY n DESC, v) AS title_category_best FROM title_category_n),
company_n AS (SELECT company AS v, count(*) AS n FROM base WHERE company IS NOT NULL GROUP BY 1),
company_s AS (SELECT v AS company, first_value(v) OVER (PARTITION BY lower(v) ORDER BY n DESC, v) AS company_best FROM company_n),
state_n AS (SELECT state AS v, count(*) AS n FROM base WHERE state IS NOT NULL GROUP BY 1),
state_s AS (SELECT v AS state, first_value(v) OVER (PARTITION BY lower(v) ORDER BY n DESC, v) AS state_best FROM state_n)
SELECT job_id, job_title, title_category_best AS title_category, company_best AS company, rating, description,
       (SELECT string_agg(item, ', ' ORDER BY first) FROM
         (SELECT item, min(i) AS first FROM
           (SELECT trim(unnest(string_split(extracted_skills, ',')), ' ') AS item,
                   generate_subscripts(string_split(extracted_skills, ','), 1) AS i)
          WHERE item <> '' GROUP BY item)) AS extracted_skills,
       avg_salary_k, experience_level, state_best AS state, posted_at
FROM base LEFT JOIN title_category_s USING (title_category) LEFT JOIN company_s USING (company)
LEFT JOIN state_s USING (state)
