SELECT * REPLACE (coalesce(cool_reviews, 0) AS cool_reviews)
FROM (
    SELECT state, city, postal_code, count(*) AS listings, count(hours) AS with_hours,
           count(*) FILTER (late_days > 0) AS open_late, count(*) FILTER (no_sunday) AS no_sunday,
           median(open_seconds)::BIGINT AS open_p50
    FROM listings WHERE is_located GROUP BY state, city, postal_code)
LEFT JOIN (
    SELECT state, city, postal_code, count(*) AS cool_reviews
    FROM reviews JOIN homes USING (business_id) WHERE cool > 0 GROUP BY ALL)
USING (state, city, postal_code)
