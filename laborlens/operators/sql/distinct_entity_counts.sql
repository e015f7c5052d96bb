-- Distinct companies and distinct city names, case-insensitive, blank and NULL as one value.
SELECT (SELECT (count(DISTINCT lower(company)) FILTER (WHERE company <> '')
                + max(CASE WHEN company IS NULL OR company = '' THEN 1 ELSE 0 END))::BIGINT FROM job_postings) AS total_companies,
       (SELECT (count(DISTINCT lower(city)) FILTER (WHERE city <> '')
                + max(CASE WHEN city IS NULL OR city = '' THEN 1 ELSE 0 END))::BIGINT FROM city_listings) AS total_cities
