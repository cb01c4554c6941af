SELECT IF(day_no IS NULL, 'unknown_key', 'invalid_value') AS problem,
       IF(day_no IS NULL, key, value) AS raw, count(*) AS entries,
       count(DISTINCT business_id) AS businesses, min(business_id) AS example_id
FROM (SELECT record_no, business_id, unnest(map_entries(hours), recursive := true) FROM listings)
LEFT JOIN days ON key = day_name
ANTI JOIN open_days USING (record_no, day_no)
WHERE day_no IS NULL OR value IS NOT NULL
GROUP BY ALL
