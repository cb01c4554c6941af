SELECT business_id,
       max(IF(day_no = 0, 60 * (closes - open_min), 0))::BIGINT AS monday_seconds,
       max(IF(day_no = 1, 60 * (closes - open_min), 0))::BIGINT AS tuesday_seconds,
       max(IF(day_no = 2, 60 * (closes - open_min), 0))::BIGINT AS wednesday_seconds,
       max(IF(day_no = 3, 60 * (closes - open_min), 0))::BIGINT AS thursday_seconds,
       max(IF(day_no = 4, 60 * (closes - open_min), 0))::BIGINT AS friday_seconds,
       max(IF(day_no = 5, 60 * (closes - open_min), 0))::BIGINT AS saturday_seconds,
       max(IF(day_no = 6, 60 * (closes - open_min), 0))::BIGINT AS sunday_seconds
FROM listings LEFT JOIN open_days USING (record_no)
WHERE hours IS NOT NULL GROUP BY record_no, business_id
