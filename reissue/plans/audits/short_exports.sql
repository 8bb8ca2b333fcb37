WITH sized AS (
    SELECT file_name, report_name, data_year, refresh_date,
        (SELECT count(*) FROM data_lines WHERE data_lines.file_id = named_files.file_id) AS data_lines
    FROM named_files
)
SELECT this.*, max(earlier.data_lines) AS earlier_lines
FROM sized AS this JOIN sized AS earlier USING (report_name, data_year)
WHERE earlier.refresh_date < this.refresh_date
GROUP BY ALL HAVING this.data_lines < 0.9 * earlier_lines
