SELECT business_id, state, city, postal_code, open_seconds, 604800 - open_seconds AS closed_seconds
FROM listings WHERE hours IS NOT NULL
