-- Clean term dictionary: NULL rows dropped, terms stripped of ' ,.' at both ends, last row by ord wins.
WITH t AS (SELECT trim(term, ' ,.') AS term, skill, ord FROM skill_terms
           WHERE term IS NOT NULL AND skill IS NOT NULL)
SELECT term, arg_max(skill, ord) AS skill, max(ord)::INTEGER AS ord
FROM t WHERE term <> '' GROUP BY term
