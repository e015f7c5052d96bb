-- Postings per certification and year that name it in their description or requirements.
WITH texts AS (SELECT job_id, lower(description) AS t FROM job_postings
               UNION ALL SELECT job_id, lower(requirements) FROM posting_requirements),
found AS (SELECT DISTINCT job_id, certification FROM texts JOIN certification_terms
          ON trim(term) <> '' AND regexp_matches(t, '(^|[^a-z0-9])' || regexp_escape(lower(term)) || '($|[^a-z0-9])')),
n AS (SELECT certification, year(posted_at) AS year, count(*) AS mentions
      FROM job_postings JOIN found USING (job_id) GROUP BY ALL),
totals AS (SELECT year(posted_at) AS year, count(*) AS total FROM job_postings GROUP BY ALL),
grid AS (SELECT certification, year
         FROM (SELECT DISTINCT certification FROM certification_terms WHERE certification IS NOT NULL)
         CROSS JOIN (SELECT unnest(range(min(year(posted_at)), max(year(posted_at)) + 1)) AS year FROM job_postings)),
filled AS (SELECT certification, year, coalesce(mentions, 0) AS mentions, total
           FROM grid LEFT JOIN n USING (certification, year) LEFT JOIN totals USING (year))
SELECT certification, year::INTEGER AS year, mentions, 100.0 * mentions / total AS share_pct,
       mentions - lag(mentions) OVER (PARTITION BY certification ORDER BY year) AS change
FROM filled
