WITH listing_checks AS (
    SELECT count(*) AS checked,
           count(*) FILTER (copies > 1) AS repeated_business_id,
           count(*) FILTER (NOT is_located) AS null_location,
           count(*) FILTER (postal_code = '') AS empty_postal_code,
           count(*) FILTER (hours IS NULL) AS no_hours,
           count(*) FILTER (filled_days > readable_days) AS invalid_day,
           count(*) FILTER (cardinality(hours) > day_keys) AS unknown_day_key,
           count(*) FILTER (NOT is_placed) AS invalid_coordinates
    FROM (
        SELECT *, count(*) OVER (PARTITION BY business_id) AS copies,
               (SELECT count(*) FROM days WHERE hours[day_name] IS NOT NULL) AS filled_days,
               (SELECT count(*) FROM days WHERE list_contains(map_keys(hours), day_name)) AS day_keys,
               (SELECT count(*) FROM open_days d WHERE d.record_no = l.record_no) AS readable_days
        FROM listings l)
), review_checks AS (
    SELECT count(*) AS checked,
           count(*) FILTER (copies > 1) AS repeated_review_id,
           count(*) FILTER (cool IS NULL) AS null_cool,
           count(*) FILTER (cool < 0) AS negative_cool,
           count(*) FILTER (written_at IS NULL) AS invalid_date,
           count(*) FILTER (business_id NOT IN (SELECT business_id FROM businesses)) AS unknown_business
    FROM (SELECT *, count(*) OVER (PARTITION BY review_id) AS copies FROM deliveries)
)
SELECT check_name, checked, failed FROM (
    (UNPIVOT listing_checks ON COLUMNS(* EXCLUDE (checked)) INTO NAME check_name VALUE failed)
    UNION ALL
    (UNPIVOT review_checks ON COLUMNS(* EXCLUDE (checked)) INTO NAME check_name VALUE failed))
