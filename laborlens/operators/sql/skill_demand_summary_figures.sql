-- Figures of the skill-demand summary (the sentence itself is free text).
WITH p AS (SELECT * FROM job_postings WHERE extracted_skills IS NOT NULL AND extracted_skills <> ''),
items AS (SELECT job_id, trim(s, ' ') AS skill FROM p, unnest(string_split(extracted_skills, ',')) AS t(s)),
per AS (SELECT skill, count(*) AS items, count(DISTINCT job_id) AS listing FROM items WHERE skill <> '' GROUP BY skill),
top AS (SELECT * FROM per ORDER BY items DESC, skill LIMIT 5)
SELECT (SELECT count(*) FROM p)::BIGINT AS postings, (SELECT count(*) FROM per)::BIGINT AS distinct_skills,
       (SELECT skill FROM top ORDER BY items DESC, skill LIMIT 1) AS top_skill,
       100e0 * (SELECT listing FROM top ORDER BY items DESC, skill LIMIT 1) / NULLIF((SELECT count(*) FROM p), 0)
         AS top_skill_share_pct,
       (SELECT string_agg(skill, ', ' ORDER BY items DESC, skill) FROM top) AS top_5
