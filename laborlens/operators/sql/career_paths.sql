-- Three most similar other roles per candidate, with salary change and skills to add.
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
        FROM sk a, sk b),
c AS (SELECT r.resume_id, r.current_category, rs.r_skills, cur.avg_salary_k AS cur_mean,
             cur.title_category IS NOT NULL AS known
      FROM candidate_resumes r JOIN rs USING (resume_id) LEFT JOIN sk cur ON cur.title_category = r.current_category),
o AS (SELECT c.resume_id, s.role_2, s.similarity, sk.avg_salary_k AS mean, c.cur_mean,
             list_sort(list_filter(sk.skills, lambda x: NOT list_contains(c.r_skills, x))) AS add,
             row_number() OVER (PARTITION BY c.resume_id ORDER BY s.similarity DESC, s.role_2) AS rank
      FROM c JOIN sim s ON s.role_1 = c.current_category AND s.role_2 <> s.role_1 JOIN sk ON sk.title_category = s.role_2
      WHERE c.known),
dl AS (SELECT *, round_even(100e0 * (mean / cur_mean - 1), 1) AS delta FROM o WHERE rank <= 3)
SELECT resume_id, 'ok' AS status, rank::INTEGER AS rank, role_2 AS suggested_role,
       round_even(similarity, 2) AS skill_similarity, round_even(mean, 1) AS avg_salary_k,
       CASE WHEN delta IS NULL THEN NULL ELSE (CASE WHEN delta >= 0 THEN '+' ELSE '-' END) || printf('%.1f', abs(delta)) || '%' END
         AS salary_delta_vs_current,
       CASE WHEN len(add) = 0 THEN '(already covered)' ELSE array_to_string(add, ', ') END AS skills_to_add
FROM dl
UNION ALL
SELECT resume_id, 'unknown_role', NULL, NULL, NULL, NULL, NULL, NULL FROM c WHERE NOT known
