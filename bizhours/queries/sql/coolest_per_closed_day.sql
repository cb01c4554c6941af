SELECT DISTINCT ON (day_name, state, city, postal_code) day_name, state, city, postal_code,
       count(*) OVER (PARTITION BY day_name, state, city, postal_code) AS candidates,
       business_id, coalesce(cool_counts.cool_reviews, 0) AS cool_reviews
FROM (SELECT DISTINCT ON (day_name, business_id) * FROM reportable, days
      WHERE hours[day_name] IS NULL ORDER BY state, city, postal_code)
LEFT JOIN cool_counts USING (business_id)
ORDER BY cool_reviews DESC, business_id
