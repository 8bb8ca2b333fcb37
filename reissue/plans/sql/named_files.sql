-- The well-named files, with their reports.
SELECT * FROM parsed_files JOIN known_reports USING (report_name) WHERE reject_reason IS NULL
