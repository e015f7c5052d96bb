-- Per UTC month: postings listing each skill (repeats within a posting count once)
-- against all postings of the month.
WITH p AS (SELECT job_id, date_trunc('month', posted_at)::DATE AS month, extracted_skills
           FROM job_postings WHERE posted_at IS NOT NULL),
t AS (SELECT month, count(*)::BIGINT AS month_postings FROM p GROUP BY month),
i AS (SELECT DISTINCT job_id, month, trim(unnest(string_split(extracted_skills, ','))) AS skill FROM p),
c AS (SELECT month, skill, count(*)::BIGINT AS postings FROM i WHERE skill <> '' GROUP BY month, skill)
SELECT c.month, c.skill, c.postings, t.month_postings, 100e0 * c.postings / t.month_postings AS share_pct
FROM c JOIN t USING (month)
