-- The five most demanded skills of the target role each candidate lacks.
WITH d AS (SELECT trim(term, ' ,.') AS term, skill, ord FROM skill_terms WHERE term IS NOT NULL AND skill IS NOT NULL),
dict AS (SELECT lower(term) AS t, arg_max(skill, ord) AS skill FROM d WHERE term <> '' GROUP BY term),
rs AS (SELECT r.resume_id,
              coalesce(list_sort(list_distinct(list(dict.skill) FILTER (WHERE dict.skill IS NOT NULL))), []::VARCHAR[]) AS r_skills
       FROM candidate_resumes r LEFT JOIN dict
         ON contains(lower(coalesce(r.resume_text, '')), dict.t)
        AND regexp_matches(lower(coalesce(r.resume_text, '')), '(^|[^a-z0-9])' || regexp_escape(dict.t) || '($|[^a-z0-9])')
       GROUP BY r.resume_id),
ps AS (SELECT job_id, job_title, company, title_category, description, avg_salary_k,
              list_sort(list_distinct(list_filter(list_transform(string_split(extracted_skills, ','), lambda x: trim(x, ' ')),
                                                  lambda x: x <> ''))) AS p_skills
       FROM job_postings WHERE extracted_skills IS NOT NULL AND extracted_skills <> ''),
n AS (SELECT title_category, count(*) AS n FROM ps GROUP BY title_category),
l AS (SELECT title_category, skill, count(*) AS listing
      FROM (SELECT title_category, job_id, unnest(p_skills) AS skill FROM ps) GROUP BY title_category, skill),
g AS (SELECT r.resume_id, l.skill, l.listing * 100e0 / n.n AS share, list_contains(rs.r_skills, l.skill) AS has, n.n
      FROM candidate_resumes r JOIN rs USING (resume_id) JOIN l ON l.title_category = r.target_category
      JOIN n ON n.title_category = r.target_category),
gap AS (SELECT *, row_number() OVER (PARTITION BY resume_id ORDER BY share DESC, skill) AS priority FROM g WHERE NOT has)
SELECT resume_id, priority::INTEGER AS priority, skill, round_even(share, 1) AS pct_of_postings_requiring, n < 10 AS low_sample
FROM gap WHERE priority <= 5
