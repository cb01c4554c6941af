SELECT cool, count(review_id) AS reviews
FROM range(-1, 503) AS votes(cool) LEFT JOIN reviews USING (cool)
GROUP BY cool ORDER BY cool
