-- Correlation and least-squares line of posting salary on rating.
WITH p AS (SELECT rating AS x, avg_salary_k AS y FROM job_postings WHERE rating IS NOT NULL AND avg_salary_k IS NOT NULL),
s AS (SELECT count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy, avg(x) AS mx, avg(y) AS my FROM p)
SELECT n::BIGINT AS n,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS pearson_r,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS intercept
FROM s
