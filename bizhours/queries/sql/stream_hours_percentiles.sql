SELECT * FROM percentiles_report
