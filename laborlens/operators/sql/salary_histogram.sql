-- Equal-width histogram of salaries in 50 bins, empty bins included.
WITH b AS (SELECT min(salary_in_usd)::DOUBLE AS lo, max(salary_in_usd)::DOUBLE AS hi FROM salary_records),
w AS (SELECT lo, hi, (hi - lo) / 50 AS w FROM b),
binned AS (SELECT CASE WHEN w.w = 0 THEN 1
                       ELSE least(floor((salary_in_usd::DOUBLE - w.lo) / w.w)::INTEGER + 1, 50) END AS bin
           FROM salary_records, w WHERE salary_in_usd IS NOT NULL),
c AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin),
bins AS (SELECT unnest(range(1, 51)) AS bin)
SELECT bins.bin::INTEGER AS bin, w.lo + (bins.bin - 1) * w.w AS bin_start, w.lo + bins.bin * w.w AS bin_end,
       coalesce(c.n, 0)::BIGINT AS count
FROM bins CROSS JOIN w LEFT JOIN c ON c.bin = bins.bin
WHERE w.lo IS NOT NULL
