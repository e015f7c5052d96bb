-- Jobs per required skill and adoption level.
SELECT required_skills, ai_adoption_level, count(*)::BIGINT AS job_count
FROM ai_job_market GROUP BY required_skills, ai_adoption_level
