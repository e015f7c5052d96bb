-- Pearson correlation of every ordered pair of salary features, pairwise-complete rows.
WITH f AS (
  SELECT salary_in_usd::DOUBLE AS salary_in_usd, work_year::DOUBLE AS work_year, remote_ratio::DOUBLE AS remote_ratio,
         (CASE experience_level WHEN 'EN' THEN 1 WHEN 'MI' THEN 2 WHEN 'SE' THEN 3 WHEN 'EX' THEN 4 END)::DOUBLE AS experience_rank,
         (CASE company_size WHEN 'S' THEN 1 WHEN 'M' THEN 2 WHEN 'L' THEN 3 END)::DOUBLE AS company_size_rank,
         (CASE WHEN remote_ratio = 100 THEN 1 ELSE 0 END)::DOUBLE AS is_remote
  FROM salary_records),
l AS (UNPIVOT (SELECT row_number() OVER () AS rid, * FROM f) ON COLUMNS(* EXCLUDE rid) INTO NAME feature VALUE v),
pairs AS (SELECT a.feature AS feature_1, b.feature AS feature_2, a.v AS x, b.v AS y
          FROM l a JOIN l b USING (rid))
SELECT feature_1, feature_2, count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 THEN regr_sxy(y, x) / nullif(sqrt(regr_sxx(y, x) * regr_syy(y, x)), 0) END AS correlation
FROM pairs GROUP BY feature_1, feature_2
