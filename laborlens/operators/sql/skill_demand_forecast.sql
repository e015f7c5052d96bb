-- Straight-line forecast of yearly skill-list mentions per skill with mentions in at least two years.
WITH items AS (SELECT trim(s, ' ') AS skill, year(posted_at) AS work_year
               FROM job_postings, unnest(string_split(extracted_skills, ',')) AS t(s)
               WHERE extracted_skills IS NOT NULL),
n AS (SELECT skill, work_year, count(*)::DOUBLE AS actual FROM items
      WHERE skill <> '' AND work_year IS NOT NULL GROUP BY skill, work_year),
years AS (SELECT unnest(range(min(year(posted_at)), max(year(posted_at)) + 1)) AS work_year FROM job_postings),
m AS (SELECT skill, work_year, coalesce(actual, 0) AS actual
      FROM (SELECT skill FROM n GROUP BY skill HAVING count(*) >= 2) CROSS JOIN years LEFT JOIN n USING (skill, work_year)),
c AS (SELECT skill, regr_slope(actual, work_year) AS b, regr_intercept(actual, work_year) AS a,
             max(work_year) AS last, avg(actual) AS ybar FROM m GROUP BY skill),
rows AS (SELECT m.skill, work_year, actual, false AS is_forecast FROM m JOIN c USING (skill)
         UNION ALL SELECT skill, last + 1, NULL, true FROM c
         UNION ALL SELECT skill, last + 2, NULL, true FROM c),
fit AS (SELECT r.*, c.a + c.b * r.work_year AS predicted, c.ybar FROM rows r JOIN c USING (skill)),
ss AS (SELECT skill, sum((actual - predicted) ^ 2) AS res, CASE WHEN min(actual) < max(actual) THEN sum((actual - ybar) ^ 2) END AS tot
       FROM fit WHERE NOT is_forecast GROUP BY skill)
SELECT skill, work_year::INTEGER AS work_year, actual, predicted, is_forecast,
       CASE WHEN ss.tot > 0 THEN 1 - ss.res / ss.tot END AS r2
FROM fit JOIN ss USING (skill)
