-- Top 10 postings by TF-IDF cosine to the query, which joins the corpus as one extra document.
WITH corpus AS (SELECT job_id, 0 AS q, coalesce(description, '') AS d FROM job_postings
                UNION ALL SELECT NULL, 1, 'python sql dashboards remote'),
n AS (SELECT count(*)::DOUBLE AS n FROM corpus),
toks AS (SELECT job_id, q, unnest(list_filter(regexp_extract_all(lower(d), '[\p{L}\p{N}_]{2,}'),
                                              lambda x: NOT list_contains([{stop_words}], x))) AS term FROM corpus),
tf AS (SELECT job_id, q, term, count(*) AS tf FROM toks GROUP BY job_id, q, term),
st AS (SELECT term, count(*) AS df, sum(tf) AS total FROM tf GROUP BY term HAVING count(*) >= 2),
vocab AS (SELECT term, ln((1 + (SELECT n FROM n)) / (1 + df)) + 1 AS idf FROM st ORDER BY total DESC, term LIMIT 3000),
raw AS (SELECT job_id, q, term, tf * idf AS raw FROM tf JOIN vocab USING (term)),
vec AS (SELECT job_id, q, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY job_id, q)) AS w FROM raw),
s AS (SELECT a.job_id, sum(a.w * b.w) AS score FROM vec a JOIN vec b ON a.term = b.term AND b.q = 1
      WHERE a.q = 0 GROUP BY a.job_id HAVING sum(a.w * b.w) > 0),
r AS (SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, job_id))::INTEGER AS rank, job_id, score FROM s)
SELECT r.rank, r.job_id, p.job_title, p.company, r.score FROM r JOIN job_postings p USING (job_id) WHERE r.rank <= 10
