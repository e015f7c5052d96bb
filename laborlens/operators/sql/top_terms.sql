-- Top 25 words and word pairs by occurrences, among terms in at least 5 descriptions.
WITH toks AS (
  SELECT job_id, list_filter(regexp_extract_all(lower(description), '[\p{L}\p{N}_]{2,}'),
                             lambda x: NOT list_contains([{stop_words}], x)) AS t
  FROM job_postings WHERE description IS NOT NULL),
terms AS (
  SELECT job_id, unnest(t) AS term FROM toks
  UNION ALL
  SELECT job_id, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM toks),
per AS (SELECT term, count(*)::BIGINT AS count, count(DISTINCT job_id)::BIGINT AS doc_count
        FROM terms GROUP BY term HAVING count(DISTINCT job_id) >= 5)
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY count DESC, term))::INTEGER AS position, term, count, doc_count FROM per)
WHERE position <= 25
