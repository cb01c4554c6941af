SELECT * FROM decoded_reviews
