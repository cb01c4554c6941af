SELECT * EXCLUDE (businesses) FROM percentiles_report
