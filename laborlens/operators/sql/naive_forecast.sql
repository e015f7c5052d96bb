-- Each year predicted by the mean of the year present before it; forecasts carry the last mean.
WITH m AS (SELECT work_year, avg(salary_in_usd) AS actual FROM salary_records
           WHERE salary_in_usd IS NOT NULL GROUP BY work_year),
last AS (SELECT max(work_year) AS y, arg_max(actual, work_year) AS v FROM m)
SELECT work_year::INTEGER AS work_year, actual, lag(actual) OVER (ORDER BY work_year) AS predicted,
       false AS is_forecast FROM m
UNION ALL SELECT (y + 1)::INTEGER, NULL, v, true FROM last
UNION ALL SELECT (y + 2)::INTEGER, NULL, v, true FROM last
