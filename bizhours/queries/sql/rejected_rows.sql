SELECT source, line_id, reason, line FROM screened_businesses WHERE reason IS NOT NULL
UNION ALL
SELECT source, line_id, reason, line FROM screened_reviews WHERE reason IS NOT NULL
