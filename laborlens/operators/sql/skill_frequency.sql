-- The 15 most listed skills, repeats counted.
WITH items AS (SELECT trim(s, ' ') AS skill
               FROM job_postings, unnest(string_split(extracted_skills, ',')) AS t(s)
               WHERE extracted_skills IS NOT NULL),
c AS (SELECT skill, count(*)::BIGINT AS mentions FROM items WHERE skill <> '' GROUP BY skill)
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY mentions DESC, skill))::INTEGER AS position, skill, mentions FROM c)
WHERE position <= 15
