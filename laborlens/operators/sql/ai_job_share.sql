-- Postings per UTC month and trimmed state, and how many name an AI skill in their
-- skill list or contain an AI skill's dictionary term in their description.
WITH d AS (SELECT trim(term, ' ,.') AS term, skill, ord FROM skill_terms
           WHERE term IS NOT NULL AND skill IS NOT NULL),
dict AS (SELECT lower(term) AS t, arg_max(skill, ord) AS skill FROM d WHERE term <> '' GROUP BY term),
ai_terms AS (SELECT t FROM dict WHERE skill IN ('Computer Vision', 'Deep Learning', 'Machine Learning', 'Nlp')),
in_text AS (SELECT DISTINCT p.job_id
            FROM job_postings p JOIN ai_terms a
              ON contains(lower(coalesce(p.description, '')), a.t)
             AND regexp_matches(lower(coalesce(p.description, '')),
                                '(^|[^a-z0-9])' || regexp_escape(a.t) || '($|[^a-z0-9])')),
listed AS (SELECT DISTINCT job_id
           FROM (SELECT job_id, trim(unnest(string_split(extracted_skills, ','))) AS s FROM job_postings)
           WHERE s IN ('Computer Vision', 'Deep Learning', 'Machine Learning', 'Nlp')),
c AS (SELECT date_trunc('month', p.posted_at)::DATE AS month, trim(p.state) AS state, count(*)::BIGINT AS postings,
             (count(*) FILTER (WHERE t.job_id IS NOT NULL OR l.job_id IS NOT NULL))::BIGINT AS ai_postings
      FROM job_postings p LEFT JOIN in_text t USING (job_id) LEFT JOIN listed l USING (job_id)
      WHERE p.posted_at IS NOT NULL
      GROUP BY 1, 2)
SELECT month, state, postings, ai_postings, 100e0 * ai_postings / postings AS ai_share_pct FROM c
