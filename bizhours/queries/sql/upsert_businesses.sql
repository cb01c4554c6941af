SELECT business_id, update_id, name, state, city, postal_code, is_open, review_count, open_seconds
FROM current_listings
