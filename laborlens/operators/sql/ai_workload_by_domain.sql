-- Rows and mean workload ratio per domain and task count.
SELECT domain, tasks::INTEGER AS tasks, count(*)::BIGINT AS rows, avg(ai_workload_ratio) AS avg_ai_workload_ratio
FROM ai_task_impact GROUP BY domain, tasks
