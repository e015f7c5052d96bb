-- Listings per trimmed state and UTC month from the state's first month to the
-- table's last month (gaps 0), indexed to the first month's listings = 100.
WITH c AS (SELECT trim(state) AS state, date_trunc('month', posted_at)::DATE AS month, count(*) AS n
           FROM city_listings WHERE posted_at IS NOT NULL AND state IS NOT NULL GROUP BY 1, 2),
b AS (SELECT state, min(month) AS first_month, arg_min(n, month) AS base_listings FROM c GROUP BY state),
s AS (SELECT b.state, b.base_listings,
             unnest(generate_series(b.first_month, (SELECT max(month) FROM c), INTERVAL 1 MONTH))::DATE AS month
      FROM b)
SELECT s.state, s.month, coalesce(c.n, 0)::BIGINT AS listings, s.base_listings::BIGINT AS base_listings,
       100e0 * coalesce(c.n, 0) / s.base_listings AS hiring_index
FROM s LEFT JOIN c ON c.state = s.state AND c.month = s.month
