SELECT business_id, name, state, city, postal_code FROM listings WHERE no_sunday
