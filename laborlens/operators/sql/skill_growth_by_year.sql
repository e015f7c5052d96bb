-- Listed-skill mentions in the first and last posting year, growth and rank.
WITH b AS (SELECT min(year(posted_at)) AS lo, max(year(posted_at)) AS hi FROM job_postings),
items AS (SELECT trim(s, ' ') AS skill, year(posted_at) AS y
          FROM job_postings, unnest(string_split(extracted_skills, ',')) AS t(s)
          WHERE extracted_skills IS NOT NULL),
per AS (SELECT skill, count(*) FILTER (WHERE y = (SELECT lo FROM b))::BIGINT AS first_year_mentions,
               count(*) FILTER (WHERE y = (SELECT hi FROM b))::BIGINT AS last_year_mentions,
               count(*)::BIGINT AS total_mentions
        FROM items WHERE skill <> '' GROUP BY skill HAVING count(*) >= 10)
SELECT skill, first_year_mentions, last_year_mentions,
       last_year_mentions - first_year_mentions AS net_growth,
       round(100e0 * (last_year_mentions / NULLIF(first_year_mentions, 0)::DOUBLE - 1), 1) AS pct_growth,
       total_mentions,
       (rank() OVER (ORDER BY last_year_mentions - first_year_mentions DESC))::INTEGER AS growth_rank
FROM per
