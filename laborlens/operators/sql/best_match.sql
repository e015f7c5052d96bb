-- The best posting per resume by 0.65 * Jaccard + 0.35 * cosine, '(none)' when nothing is missing.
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
corpus AS (SELECT 0 AS kind, job_id AS id, coalesce(description, '') AS d FROM ps
                UNION ALL SELECT 1, resume_id, coalesce(resume_text, '') FROM candidate_resumes),
n AS (SELECT count(*)::DOUBLE AS n FROM corpus),
toks AS (SELECT kind, id, unnest(list_filter(regexp_extract_all(lower(d), '[\p{L}\p{N}_]{2,}'),
                                             lambda x: NOT list_contains([{stop_words}], x))) AS term FROM corpus),
tf AS (SELECT kind, id, term, count(*) AS tf FROM toks GROUP BY kind, id, term),
st AS (SELECT term, count(*) AS df, sum(tf) AS total FROM tf GROUP BY term HAVING count(*) >= 2),
vocab AS (SELECT term, ln((1 + (SELECT n FROM n)) / (1 + df)) + 1 AS idf FROM st ORDER BY total DESC, term LIMIT 3000),
raw AS (SELECT kind, id, term, tf * idf AS raw FROM tf JOIN vocab USING (term)),
vec AS (SELECT kind, id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY kind, id)) AS w FROM raw),
cos AS (SELECT b.id AS resume_id, a.id AS job_id, sum(a.w * b.w) AS cosine
        FROM vec a JOIN vec b ON a.term = b.term AND a.kind = 0 AND b.kind = 1
        GROUP BY b.id, a.id HAVING sum(a.w * b.w) > 0),
allp AS (SELECT rs.resume_id, ps.job_id, ps.job_title, ps.company,
                CASE WHEN len(list_distinct(list_concat(rs.r_skills, ps.p_skills))) = 0 THEN 0e0
                     ELSE len(list_intersect(rs.r_skills, ps.p_skills)) / len(list_distinct(list_concat(rs.r_skills, ps.p_skills)))::DOUBLE END AS j,
                coalesce(cos.cosine, 0e0) AS c,
                array_to_string(list_sort(list_intersect(ps.p_skills, rs.r_skills)), ', ') AS matched_skills,
                array_to_string(list_sort(list_filter(ps.p_skills, lambda x: NOT list_contains(rs.r_skills, x))), ', ') AS missing_skills
         FROM rs CROSS JOIN ps LEFT JOIN cos ON cos.resume_id = rs.resume_id AND cos.job_id = ps.job_id),
r AS (SELECT *, 0.65 * j + 0.35 * c AS match_score,
             row_number() OVER (PARTITION BY resume_id ORDER BY round(0.65 * j + 0.35 * c, 9) DESC, job_id) AS rank FROM allp)
SELECT resume_id, job_id, job_title, company, match_score, matched_skills,
       CASE WHEN missing_skills = '' THEN '(none)' ELSE missing_skills END AS missing_skills
FROM r WHERE rank = 1
