-- Growth, Stable and Decline counts per industry.
SELECT industry,
       (count(*) FILTER (WHERE job_growth_projection = 'Growth'))::BIGINT AS growth,
       (count(*) FILTER (WHERE job_growth_projection = 'Stable'))::BIGINT AS stable,
       (count(*) FILTER (WHERE job_growth_projection = 'Decline'))::BIGINT AS decline
FROM ai_job_market GROUP BY industry
