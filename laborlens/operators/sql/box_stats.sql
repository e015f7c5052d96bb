-- Quartiles, whiskers and outliers of salary per experience level.
WITH v AS (SELECT experience_level, salary_in_usd::DOUBLE AS x FROM salary_records
           WHERE experience_level IS NOT NULL AND salary_in_usd IS NOT NULL),
q AS (SELECT experience_level, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY experience_level)
SELECT q.experience_level, q.n::BIGINT AS n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       (count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)))::BIGINT AS outliers
FROM q JOIN v USING (experience_level)
GROUP BY q.experience_level, q.n, q.q1, q.median, q.q3
