SELECT state, city, postal_code,
       row_number() OVER (PARTITION BY state, city, postal_code
                          ORDER BY cool_reviews DESC NULLS LAST, business_id)::INTEGER AS place,
       business_id, coalesce(cool_reviews, 0) AS cool_reviews
FROM homes LEFT JOIN cool_counts USING (business_id)
QUALIFY place <= 3
