SELECT DISTINCT ON (state, city, postal_code) state, city, postal_code, business_id,
       count(*) FILTER (cool > 0) AS cool_reviews
FROM (SELECT DISTINCT ON (business_id) * FROM current_listings WHERE no_sunday AND is_located
      ORDER BY state, city, postal_code)
LEFT JOIN latest_reviews USING (business_id)
GROUP BY state, city, postal_code, business_id
ORDER BY cool_reviews DESC, business_id
