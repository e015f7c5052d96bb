-- Gaussian kernel density of salaries on a 200-point grid, plus counts scaled to 50 bins.
WITH x AS (SELECT salary_in_usd::DOUBLE AS v FROM salary_records WHERE salary_in_usd IS NOT NULL),
st AS (SELECT count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM x),
p AS (SELECT n, lo, hi, s * pow(n, -0.2) AS h FROM st WHERE n >= 2 AND s > 0),
grid AS (SELECT k, lo + (k - 1) * (hi - lo) / 199 AS g FROM p, (SELECT unnest(range(1, 201)) AS k)),
d AS (SELECT grid.k, grid.g, sum(exp(-pow(grid.g - x.v, 2) / (2 * p.h * p.h))) / (p.n * p.h * sqrt(2 * pi())) AS density
      FROM grid, x, p GROUP BY grid.k, grid.g, p.n, p.h)
SELECT d.k::INTEGER AS k, d.g AS grid_value, d.density, d.density * p.n * (p.hi - p.lo) / 50 AS scaled_count
FROM d, p
