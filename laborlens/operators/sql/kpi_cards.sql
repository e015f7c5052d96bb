-- Headline numbers of the four dashboard pages, unfiltered.
WITH y AS (SELECT max(work_year) AS y FROM salary_records),
s AS (SELECT count(*)::DOUBLE AS total, avg(salary_in_usd) AS mean,
             quantile_cont(salary_in_usd, 0.5) AS med, quantile_cont(salary_in_usd, 0.25) AS p25,
             quantile_cont(salary_in_usd, 0.75) AS p75,
             count(*) FILTER (WHERE work_year = (SELECT y FROM y)) AS ny,
             count(*) FILTER (WHERE work_year = (SELECT y FROM y) - 1) AS ny1,
             avg(salary_in_usd) FILTER (WHERE work_year = (SELECT y FROM y)) AS my,
             avg(salary_in_usd) FILTER (WHERE work_year = (SELECT y FROM y) - 1) AS my1
      FROM salary_records),
c AS (SELECT (count(DISTINCT lower(company)) FILTER (WHERE company <> '')
              + max(CASE WHEN company IS NULL OR company = '' THEN 1 ELSE 0 END))::DOUBLE AS companies FROM job_postings),
m AS (SELECT (count(*) FILTER (WHERE lower(automation_risk) = 'high'))::DOUBLE AS high,
             (count(*) FILTER (WHERE lower(remote_friendly) = 'yes'))::DOUBLE / count(*) AS share FROM ai_job_market),
i AS (SELECT avg(ai_workload_ratio) AS ratio FROM ai_task_impact)
SELECT 'executive' AS page, 'total_postings' AS measure, total AS value FROM s
UNION ALL SELECT 'executive', 'avg_salary', mean FROM s
UNION ALL SELECT 'executive', 'total_companies', companies FROM c
UNION ALL SELECT 'executive', 'remote_friendly_share', share FROM m
UNION ALL SELECT 'salary', 'avg_salary', mean FROM s
UNION ALL SELECT 'salary', 'median_salary', med FROM s
UNION ALL SELECT 'salary', 'salary_p25', p25 FROM s
UNION ALL SELECT 'salary', 'salary_p75', p75 FROM s
UNION ALL SELECT 'ai', 'avg_ai_workload_ratio', ratio FROM i
UNION ALL SELECT 'ai', 'high_automation_risk_jobs', high FROM m
UNION ALL SELECT 'ai', 'remote_friendly_share', share FROM m
UNION ALL SELECT 'forecast', 'yoy_posting_growth', (ny - ny1)::DOUBLE / nullif(ny1, 0) FROM s
UNION ALL SELECT 'forecast', 'yoy_salary_growth', (my - my1) / nullif(my1, 0) FROM s
