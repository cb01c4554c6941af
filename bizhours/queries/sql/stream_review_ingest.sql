SELECT file_name, count(*) FILTER (reason IS NULL) AS accepted, count(reason) AS quarantined,
       count(*) FILTER (reason IS NULL AND cool > 0) AS cool_reviews
FROM screened_reviews GROUP BY file_name
