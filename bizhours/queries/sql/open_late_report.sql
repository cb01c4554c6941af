SELECT * FROM open_late_report
