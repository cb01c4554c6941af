SELECT business_id,
       concat_ws(';', business_id, coalesce(state, 'None'), coalesce(city, 'None'),
                 coalesce(postal_code, 'None'), coalesce(review_count::VARCHAR, 'None'),
                 IF(hours IS NULL, 'False', 'True')) AS line
FROM businesses
