SELECT * FROM coolest_report
