-- Figures of the executive summary (the sentence itself is free text).
WITH y AS (SELECT work_year, avg(salary_in_usd) AS mean FROM salary_records GROUP BY work_year),
l AS (SELECT experience_level, count(*) AS n FROM salary_records WHERE experience_level IS NOT NULL
      GROUP BY experience_level ORDER BY n DESC, experience_level LIMIT 1),
last2 AS (SELECT * FROM y ORDER BY work_year DESC LIMIT 2)
SELECT count(*)::BIGINT AS total_rows, avg(salary_in_usd) AS avg_salary,
       (SELECT CASE experience_level WHEN 'EN' THEN 'Entry-level' WHEN 'MI' THEN 'Mid-level'
               WHEN 'SE' THEN 'Senior' WHEN 'EX' THEN 'Executive' ELSE experience_level END FROM l) AS top_level,
       100e0 * (SELECT n FROM l) / NULLIF(count(experience_level), 0) AS top_level_pct,
       100e0 * count(*) FILTER (WHERE remote_ratio = 100) / NULLIF(count(*), 0) AS remote_pct,
       (SELECT max(work_year) FROM y)::INTEGER AS latest_year,
       (SELECT CASE WHEN count(*) = 2 THEN 100e0 * (arg_max(mean, work_year) / NULLIF(arg_min(mean, work_year), 0) - 1) END
        FROM last2) AS yoy_change_pct
FROM salary_records
