-- Listings per UTC calendar month, gaps filled with 0, with the previous month and growth.
WITH c AS (SELECT date_trunc('month', posted_at)::DATE AS month, count(*) AS n FROM city_listings
           WHERE posted_at IS NOT NULL GROUP BY 1),
s AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM c),
f AS (SELECT s.month, coalesce(c.n, 0)::BIGINT AS new_postings FROM s LEFT JOIN c USING (month))
SELECT month, new_postings, lag(new_postings) OVER (ORDER BY month) AS prev_postings,
       100e0 * (new_postings / NULLIF(lag(new_postings) OVER (ORDER BY month), 0)::DOUBLE - 1) AS growth_pct
FROM f
