-- Degree-two least-squares fit of the yearly means (DuckDB's multiple regression via the normal equations
-- on the centred year), two projected years and in-sample R squared.
WITH m AS (SELECT work_year, avg(salary_in_usd) AS actual FROM salary_records
           WHERE salary_in_usd IS NOT NULL GROUP BY work_year),
xb AS (SELECT avg(work_year) AS xbar, max(work_year) AS last, avg(actual) AS ybar, count(*) AS n FROM m),
p AS (SELECT m.work_year - xb.xbar AS x, actual FROM m, xb),
s AS (SELECT count(*) AS n, sum(x) AS s1, sum(x^2) AS s2, sum(x^3) AS s3, sum(x^4) AS s4,
             sum(actual) AS t0, sum(x * actual) AS t1, sum(x^2 * actual) AS t2 FROM p),
d AS (SELECT *, n * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2) AS det FROM s),
c AS (SELECT CASE WHEN n >= 3 AND det <> 0 THEN (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)) / det END AS c0,
             CASE WHEN n >= 3 AND det <> 0 THEN (n * (t1 * s4 - t2 * s3) - t0 * (s1 * s4 - s3 * s2) + s2 * (s1 * t2 - t1 * s2)) / det END AS c1,
             CASE WHEN n >= 3 AND det <> 0 THEN (n * (s2 * t2 - s3 * t1) - s1 * (s1 * t2 - s2 * t1) + t0 * (s1 * s3 - s2 * s2)) / det END AS c2
      FROM d),
rows AS (SELECT work_year, actual, false AS is_forecast FROM m
         UNION ALL SELECT last + 1, NULL, true FROM xb UNION ALL SELECT last + 2, NULL, true FROM xb),
fit AS (SELECT r.*, c0 + c1 * (r.work_year - xbar) + c2 * (r.work_year - xbar) ^ 2 AS predicted, ybar
        FROM rows r, c, xb),
ss AS (SELECT sum((actual - predicted) ^ 2) AS res, sum((actual - ybar) ^ 2) AS tot FROM fit WHERE NOT is_forecast)
SELECT work_year::INTEGER AS work_year, actual, predicted, is_forecast,
       CASE WHEN ss.tot > 0 THEN 1 - ss.res / ss.tot END AS r2
FROM fit, ss
