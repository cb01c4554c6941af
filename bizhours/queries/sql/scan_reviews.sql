SELECT * EXCLUDE (line_id, file_name) RENAME (date AS review_date) FROM decoded_reviews
