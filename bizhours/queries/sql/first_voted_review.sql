SELECT line_id, review_id, business_id, cool, line
FROM decoded_reviews JOIN review_lines USING (line_id)
WHERE cool != 0 ORDER BY line_id LIMIT 1
