SELECT DISTINCT ON (state, city, postal_code) state, city, postal_code, business_id,
       coalesce(sum(cool), 0)::BIGINT AS cool_votes, count(cool) AS cool_reviews
FROM (SELECT DISTINCT ON (business_id) * FROM reportable WHERE no_sunday AND is_open = 1
      ORDER BY state, city, postal_code)
LEFT JOIN (SELECT * FROM latest_reviews WHERE cool > 0) USING (business_id)
GROUP BY state, city, postal_code, business_id
ORDER BY cool_votes DESC, business_id
