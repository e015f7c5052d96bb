-- Listings per state and work mode as stored, with the share of the state's listings.
WITH c AS (SELECT state, remote, count(*)::BIGINT AS job_count FROM city_listings GROUP BY state, remote)
SELECT state, remote, job_count, job_count / sum(job_count) OVER (PARTITION BY state) AS state_share FROM c
