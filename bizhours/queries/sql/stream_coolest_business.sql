SELECT DISTINCT ON (state, city, postal_code) state, city, postal_code, business_id,
       coalesce(cool_counts.cool_reviews, 0) AS cool_reviews
FROM (SELECT DISTINCT ON (business_id) * FROM reportable WHERE no_sunday
      ORDER BY state, city, postal_code)
LEFT JOIN cool_counts USING (business_id)
ORDER BY cool_reviews DESC, business_id
