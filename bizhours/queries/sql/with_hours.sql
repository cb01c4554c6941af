SELECT business_id, name, state, city, postal_code FROM businesses WHERE hours IS NOT NULL
