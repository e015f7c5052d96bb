-- Per trimmed state (NULL kept): postings listing each skill (repeats within a
-- posting count once) against all postings of the state.
WITH p AS (SELECT job_id, trim(state) AS state, extracted_skills FROM job_postings),
t AS (SELECT state, count(*)::BIGINT AS state_postings FROM p GROUP BY state),
i AS (SELECT DISTINCT job_id, state, trim(unnest(string_split(extracted_skills, ','))) AS skill FROM p),
c AS (SELECT state, skill, count(*)::BIGINT AS postings FROM i WHERE skill <> '' GROUP BY state, skill)
SELECT c.state, c.skill, c.postings, t.state_postings, 100e0 * c.postings / t.state_postings AS share_pct
FROM c JOIN t ON c.state IS NOT DISTINCT FROM t.state
