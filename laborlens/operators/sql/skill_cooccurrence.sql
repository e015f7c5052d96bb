-- Pairs of job functions attached to the same listing; repeated link rows multiply.
WITH pairs AS (SELECT a.skill_abr AS c1, b.skill_abr AS c2, count(*) AS co_occurrences
               FROM job_skill_links a JOIN job_skill_links b
                 ON a.job_id = b.job_id AND a.skill_abr < b.skill_abr
               GROUP BY a.skill_abr, b.skill_abr),
named AS (SELECT l1.skill_name AS skill_1, l2.skill_name AS skill_2, co_occurrences
          FROM pairs JOIN skill_codes l1 ON l1.skill_abr = c1 JOIN skill_codes l2 ON l2.skill_abr = c2)
SELECT skill_1, skill_2, co_occurrences::BIGINT AS co_occurrences,
       (rank() OVER (ORDER BY co_occurrences DESC))::INTEGER AS pair_rank
FROM named
