SELECT 'percentiles' AS report, * EXCLUDE (businesses) FROM percentiles_report
UNION ALL BY NAME SELECT 'open_late' AS report, * FROM open_late_report
UNION ALL BY NAME SELECT 'coolest' AS report, * FROM coolest_report
