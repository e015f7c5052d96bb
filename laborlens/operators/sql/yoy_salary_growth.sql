-- Mean salary of each slice's latest year against the year before, whole table and same slice.
WITH r AS (SELECT 'ALL' AS slice, work_year, salary_in_usd FROM salary_records
           UNION ALL SELECT upper(experience_level), work_year, salary_in_usd FROM salary_records
           WHERE experience_level IS NOT NULL),
sy AS (SELECT slice, work_year, avg(salary_in_usd) AS m FROM r GROUP BY slice, work_year),
latest AS (SELECT slice, max(work_year) AS y FROM sy GROUP BY slice)
SELECT l.slice, l.y::INTEGER AS selected_year, c.m AS avg_selected_year,
       a.m AS prior_avg_all, (c.m - a.m) / nullif(a.m, 0) AS growth_all,
       p.m AS prior_avg_filtered, (c.m - p.m) / nullif(p.m, 0) AS growth_filtered
FROM latest l JOIN sy c ON c.slice = l.slice AND c.work_year = l.y
LEFT JOIN sy a ON a.slice = 'ALL' AND a.work_year = l.y - 1
LEFT JOIN sy p ON p.slice = l.slice AND p.work_year = l.y - 1
