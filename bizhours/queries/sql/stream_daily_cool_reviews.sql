SELECT state, city, written_at::DATE AS review_day, count(*) AS reviews,
       count(*) FILTER (cool > 0) AS cool_reviews
FROM deliveries JOIN homes USING (business_id)
WHERE written_at IS NOT NULL GROUP BY state, city, review_day
