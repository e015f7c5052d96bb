-- Postings listing both of two different skills, every ordered pair that co-occurs.
WITH pairs AS (SELECT DISTINCT job_id, trim(s, ' ') AS skill
               FROM job_postings, unnest(string_split(extracted_skills, ',')) AS t(s)
               WHERE extracted_skills IS NOT NULL AND trim(s, ' ') <> '')
SELECT a.skill AS skill_1, b.skill AS skill_2, count(*)::BIGINT AS co_postings
FROM pairs a JOIN pairs b ON a.job_id = b.job_id AND a.skill <> b.skill
GROUP BY a.skill, b.skill
