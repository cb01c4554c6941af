SELECT DISTINCT review_id, delivered_at, business_id, cool, review_date FROM reviews
