SELECT * FROM run_reports
