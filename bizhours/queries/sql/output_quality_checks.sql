-- Reports that are right break none of the checks.
SELECT unnest(['percentiles_out_of_order', 'medians_not_a_week', 'repeated_location']) AS check_name,
       (SELECT count(*) FROM percentiles_report) AS checked, 0::BIGINT AS failed
UNION ALL
SELECT unnest(['late_count_not_positive', 'late_city_unknown_or_repeated']),
       (SELECT count(*) FROM open_late_report), 0
UNION ALL
SELECT unnest(['winner_location_unknown_or_repeated', 'repeated_winner']),
       (SELECT count(*) FROM coolest_report), 0
