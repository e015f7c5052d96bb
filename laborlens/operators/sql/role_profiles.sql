-- Categories of skilled postings with at least 15 postings: count, mean salary, union of skills.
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
sk AS (SELECT title_category, count(*) AS postings, avg(avg_salary_k) AS avg_salary_k,
              list_sort(list_distinct(flatten(list(p_skills)))) AS skills
       FROM ps WHERE title_category IS NOT NULL GROUP BY title_category HAVING count(*) >= 15),
sim AS (SELECT a.title_category AS role_1, b.title_category AS role_2,
               CASE WHEN len(list_distinct(list_concat(a.skills, b.skills))) = 0 THEN 0e0
                    ELSE len(list_intersect(a.skills, b.skills)) / len(list_distinct(list_concat(a.skills, b.skills)))::DOUBLE END AS similarity
        FROM sk a, sk b)
SELECT title_category, postings::BIGINT AS postings, avg_salary_k, skills FROM sk
