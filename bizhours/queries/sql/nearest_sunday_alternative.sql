SELECT * FROM (SELECT DISTINCT business_id FROM listings WHERE no_sunday AND is_placed)
LEFT JOIN (
    SELECT DISTINCT ON (shut.business_id) shut.business_id, other.business_id AS alternative_id,
           distance_m
    FROM nearby
    JOIN listings shut ON shut.record_no = a.record_no
    JOIN listings other ON other.record_no = b.record_no
    JOIN open_days sunday ON sunday.record_no = b.record_no AND day_name = 'Sunday'
    WHERE shut.no_sunday AND other.business_id != shut.business_id AND other.is_open = 1
      AND closes > open_min AND list_has_any(shut.category_list, other.category_list)
    ORDER BY distance_m, alternative_id)
USING (business_id)
