-- Each skill's co-occurrence row over all skills, divided by its sum (0 where nothing co-occurs).
WITH pairs AS (SELECT DISTINCT job_id, trim(s, ' ') AS skill
               FROM job_postings, unnest(string_split(extracted_skills, ',')) AS t(s)
               WHERE extracted_skills IS NOT NULL AND trim(s, ' ') <> ''),
m AS (SELECT a.skill AS s1, b.skill AS s2, count(*) AS c
      FROM pairs a JOIN pairs b ON a.job_id = b.job_id AND a.skill <> b.skill GROUP BY a.skill, b.skill),
sk AS (SELECT DISTINCT skill FROM pairs),
tot AS (SELECT s1, sum(c) AS t FROM m GROUP BY s1)
SELECT x.skill, y.skill AS feature, coalesce(m.c / tot.t, 0e0) AS value
FROM sk x CROSS JOIN sk y LEFT JOIN m ON m.s1 = x.skill AND m.s2 = y.skill LEFT JOIN tot ON tot.s1 = x.skill
