-- AI-impact measures per industry and for the whole table.
WITH g AS (SELECT CASE WHEN grouping(industry) = 1 THEN 'ALL' ELSE industry END AS industry,
                  count(*) AS rows,
                  count(*) FILTER (WHERE lower(automation_risk) = 'high') AS high,
                  count(*) FILTER (WHERE lower(remote_friendly) = 'yes') AS yes
           FROM ai_job_market GROUP BY ROLLUP (industry))
SELECT industry, rows::BIGINT AS rows, high::BIGINT AS high_automation_risk_jobs,
       yes::DOUBLE / rows AS remote_friendly_share,
       (SELECT avg(ai_workload_ratio) FROM ai_task_impact) AS avg_ai_workload_ratio
FROM g
