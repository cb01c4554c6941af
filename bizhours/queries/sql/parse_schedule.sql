SELECT business_id, day_name, hours[day_name] AS raw, open_min, close_min,
       coalesce(60 * (closes - open_min), 0)::BIGINT AS open_seconds
FROM (SELECT * FROM listings, days WHERE hours IS NOT NULL)
LEFT JOIN open_days USING (record_no, day_name)
