-- Straight-line forecast per experience level (EN, MI, SE, EX) with means in at least two years.
WITH m AS (SELECT experience_level, work_year, avg(salary_in_usd) AS actual FROM salary_records
           WHERE salary_in_usd IS NOT NULL AND experience_level IN ('EN', 'MI', 'SE', 'EX')
           GROUP BY experience_level, work_year),
c AS (SELECT experience_level, regr_slope(actual, work_year) AS b, regr_intercept(actual, work_year) AS a,
             max(work_year) AS last, avg(actual) AS ybar FROM m GROUP BY experience_level HAVING count(*) >= 2),
rows AS (SELECT m.experience_level, work_year, actual, false AS is_forecast FROM m JOIN c USING (experience_level)
         UNION ALL SELECT experience_level, last + 1, NULL, true FROM c
         UNION ALL SELECT experience_level, last + 2, NULL, true FROM c),
fit AS (SELECT r.*, c.a + c.b * r.work_year AS predicted, c.ybar FROM rows r JOIN c USING (experience_level)),
ss AS (SELECT experience_level, sum((actual - predicted) ^ 2) AS res, sum((actual - ybar) ^ 2) AS tot
       FROM fit WHERE NOT is_forecast GROUP BY experience_level)
SELECT experience_level, work_year::INTEGER AS work_year, actual, predicted, is_forecast,
       CASE WHEN ss.tot > 0 THEN 1 - ss.res / ss.tot END AS r2
FROM fit JOIN ss USING (experience_level)
