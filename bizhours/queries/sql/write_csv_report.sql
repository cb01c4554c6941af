SELECT business_id, coalesce(name, '') AS name, coalesce(state, '') AS state,
       coalesce(city, '') AS city, coalesce(postal_code, '') AS postal_code, open_seconds
FROM listings WHERE hours IS NOT NULL
