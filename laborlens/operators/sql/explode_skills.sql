-- One row per posting and trimmed, non-empty skill-list item.
SELECT job_id, skill FROM (
  SELECT job_id, trim(s, ' ') AS skill
  FROM job_postings, unnest(string_split(extracted_skills, ',')) AS t(s)
  WHERE extracted_skills IS NOT NULL)
WHERE skill <> ''
