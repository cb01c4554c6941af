SELECT DISTINCT ON (business_id) business_id, state, city, postal_code,
       coalesce(cool_reviews, 0) AS cool_reviews
FROM businesses LEFT JOIN cool_counts USING (business_id)
ORDER BY state NULLS FIRST, city NULLS FIRST, postal_code NULLS FIRST
