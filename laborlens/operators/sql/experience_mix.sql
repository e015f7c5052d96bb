-- Percent of rows at each of the four levels per year, over rows with any level.
SELECT work_year::INTEGER AS work_year,
       100.0 * count(*) FILTER (WHERE experience_level = 'EN') / count(*) AS en,
       100.0 * count(*) FILTER (WHERE experience_level = 'MI') / count(*) AS mi,
       100.0 * count(*) FILTER (WHERE experience_level = 'SE') / count(*) AS se,
       100.0 * count(*) FILTER (WHERE experience_level = 'EX') / count(*) AS ex
FROM salary_records WHERE experience_level IS NOT NULL GROUP BY work_year
