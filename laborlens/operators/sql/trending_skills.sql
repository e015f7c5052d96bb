-- Least-squares slope of each skill's monthly share of postings (0 in months
-- where it is absent) against the month number, for skills with 10+ postings.
WITH p AS (SELECT job_id, date_trunc('month', posted_at)::DATE AS month, extracted_skills
           FROM job_postings WHERE posted_at IS NOT NULL),
t AS (SELECT month, count(*) AS total FROM p GROUP BY month),
x AS (SELECT month, total, datediff('month', (SELECT min(month) FROM t), month)::DOUBLE AS x FROM t),
i AS (SELECT DISTINCT job_id, month, trim(unnest(string_split(extracted_skills, ','))) AS skill FROM p),
c AS (SELECT month, skill, count(*) AS n FROM i WHERE skill <> '' GROUP BY month, skill),
kept AS (SELECT skill, sum(n)::BIGINT AS postings FROM c GROUP BY skill HAVING sum(n) >= 10),
grid AS (SELECT k.skill, k.postings, x.x, 100e0 * coalesce(c.n, 0) / x.total AS y
         FROM kept k CROSS JOIN x LEFT JOIN c ON c.skill = k.skill AND c.month = x.month),
f AS (SELECT skill, any_value(postings) AS postings, count(*)::BIGINT AS months, avg(y) AS avg_share_pct,
             regr_slope(y, x) AS slope_pct_per_month,
             CASE WHEN var_pop(y) > 1e-12 THEN regr_r2(y, x) END AS r2
      FROM grid GROUP BY skill)
SELECT skill, postings, months, avg_share_pct, slope_pct_per_month, r2,
       (rank() OVER (ORDER BY slope_pct_per_month DESC NULLS LAST))::INTEGER AS trend_rank
FROM f
