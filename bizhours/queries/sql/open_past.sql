SELECT business_id, state, city, postal_code, late_days FROM listings WHERE late_days > 0
