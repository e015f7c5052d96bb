-- Canonical skills whose cleaned terms occur in the description with no [a-z0-9] neighbour.
WITH d AS (SELECT trim(term, ' ,.') AS term, skill, ord FROM skill_terms
           WHERE term IS NOT NULL AND skill IS NOT NULL),
dict AS (SELECT lower(term) AS t, arg_max(skill, ord) AS skill FROM d WHERE term <> '' GROUP BY term),
hits AS (SELECT p.job_id, dict.skill
         FROM job_postings p JOIN dict
           ON contains(lower(coalesce(p.description, '')), dict.t)
          AND regexp_matches(lower(coalesce(p.description, '')),
                             '(^|[^a-z0-9])' || regexp_escape(dict.t) || '($|[^a-z0-9])'))
SELECT p.job_id, coalesce(list_sort(list_distinct(list(h.skill) FILTER (WHERE h.skill IS NOT NULL))), [])::VARCHAR[] AS skills
FROM job_postings p LEFT JOIN hits h USING (job_id)
GROUP BY p.job_id
