SELECT state, city,
       row_number() OVER (PARTITION BY state, city ORDER BY count(*) DESC, user_id)::INTEGER AS place,
       user_id, count(*) AS cool_reviews, count(DISTINCT business_id) AS businesses,
       count(*) / sum(count(*)) OVER (PARTITION BY state, city) AS city_share
FROM reviews JOIN homes USING (business_id)
WHERE cool > 0 AND user_id IS NOT NULL
GROUP BY state, city, user_id
QUALIFY place <= 10
