SELECT source, file_name, count(*) AS total,
       count(*) FILTER (outcome = 'malformed_json') AS undecodable,
       count(*) FILTER (outcome IN ('no_hours', 'not_cool')) AS skipped,
       count(*) FILTER (outcome IN ('wrong_type', 'missing_field')) AS invalid,
       count(*) FILTER (outcome = 'used') AS used
FROM (
    SELECT source, file_name, coalesce(reason, 'used') AS outcome FROM screened_businesses
    UNION ALL
    SELECT source, file_name, coalesce(reason, IF(cool > 0, 'used', 'not_cool')) FROM screened_reviews)
GROUP BY ALL
