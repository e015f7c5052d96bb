-- TF-IDF of descriptions over the 3,000 most frequent terms found in at least 2 postings, L2-normalised.
WITH n AS (SELECT count(*)::DOUBLE AS n FROM job_postings),
toks AS (SELECT job_id, unnest(list_filter(regexp_extract_all(lower(coalesce(description, '')), '[\p{L}\p{N}_]{2,}'),
                                           lambda x: NOT list_contains([{stop_words}], x))) AS term
         FROM job_postings),
tf AS (SELECT job_id, term, count(*) AS tf FROM toks GROUP BY job_id, term),
st AS (SELECT term, count(*) AS df, sum(tf) AS total FROM tf GROUP BY term HAVING count(*) >= 2),
vocab AS (SELECT term, ln((1 + (SELECT n FROM n)) / (1 + df)) + 1 AS idf
          FROM st ORDER BY total DESC, term LIMIT 3000),
raw AS (SELECT job_id, term, tf * idf AS raw FROM tf JOIN vocab USING (term))
SELECT job_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY job_id)) AS weight FROM raw
