-- Listings per company in the latest month against the month before, ranked by change.
WITH m AS (SELECT max(date_trunc('month', posted_at))::DATE AS latest FROM city_listings),
c AS (SELECT company,
             count(*) FILTER (WHERE date_trunc('month', posted_at)::DATE = (SELECT latest FROM m))::BIGINT AS current,
             count(*) FILTER (WHERE date_trunc('month', posted_at)::DATE = ((SELECT latest FROM m) - INTERVAL 1 MONTH)::DATE)::BIGINT AS previous
      FROM city_listings WHERE company IS NOT NULL AND posted_at IS NOT NULL GROUP BY company)
SELECT company, current, previous, current - previous AS change,
       100e0 * (current / NULLIF(previous, 0)::DOUBLE - 1) AS growth_pct,
       (rank() OVER (ORDER BY current - previous DESC))::INTEGER AS growth_rank
FROM c WHERE current > 0 OR previous > 0
