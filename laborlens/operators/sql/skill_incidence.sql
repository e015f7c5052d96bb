-- Distinct (posting, listed skill) pairs with the skill's posting count.
WITH pairs AS (SELECT DISTINCT job_id, trim(s, ' ') AS skill
               FROM job_postings, unnest(string_split(extracted_skills, ',')) AS t(s)
               WHERE extracted_skills IS NOT NULL AND trim(s, ' ') <> '')
SELECT job_id, skill, (count(*) OVER (PARTITION BY skill))::BIGINT AS postings FROM pairs
