SELECT review_id, user_id, business_id, useful, funny, cool, review_date, delivered_at,
       first_delivered_at, deliveries
FROM latest_reviews JOIN (
    SELECT review_id, min(delivered_at) AS first_delivered_at,
           count(DISTINCT delivered_at) AS deliveries
    FROM reviews GROUP BY ALL) USING (review_id)
