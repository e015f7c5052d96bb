-- Straight line through the yearly means, two projected years and in-sample R squared.
WITH m AS (SELECT work_year, avg(salary_in_usd) AS actual FROM salary_records
           WHERE salary_in_usd IS NOT NULL GROUP BY work_year),
c AS (SELECT regr_slope(actual, work_year) AS b, regr_intercept(actual, work_year) AS a,
             max(work_year) AS last, avg(actual) AS ybar FROM m),
rows AS (SELECT work_year, actual, false AS is_forecast FROM m
         UNION ALL SELECT last + 1, NULL, true FROM c UNION ALL SELECT last + 2, NULL, true FROM c),
fit AS (SELECT r.*, c.a + c.b * r.work_year AS predicted, c.ybar FROM rows r, c),
ss AS (SELECT sum((actual - predicted) ^ 2) AS res, sum((actual - ybar) ^ 2) AS tot FROM fit WHERE NOT is_forecast)
SELECT work_year::INTEGER AS work_year, actual, predicted, is_forecast,
       CASE WHEN ss.tot > 0 THEN 1 - ss.res / ss.tot END AS r2
FROM fit, ss
