-- Pareto table of listings per city and state.
WITH g AS (SELECT city, state, count(*) AS job_count FROM city_listings
           WHERE city IS NOT NULL AND city <> '' GROUP BY city, state),
r AS (SELECT *, sum(job_count) OVER (ORDER BY job_count DESC, city ASC, state ASC NULLS LAST
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
             sum(job_count) OVER () AS total
      FROM g)
SELECT city, state, job_count::BIGINT AS job_count,
       (rank() OVER (ORDER BY job_count DESC))::INTEGER AS city_rank,
       running_total::BIGINT AS running_total,
       round(running_total::DOUBLE * 100 / total, 1) AS cumulative_pct
FROM r
