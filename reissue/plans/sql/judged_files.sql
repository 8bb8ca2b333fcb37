-- The first fault of each well-named file.
SELECT file_id, file_name, report_name, target_table,
    (SELECT count(*) FROM data_lines WHERE data_lines.file_id = named_files.file_id) AS line_count,
    CASE
        WHEN names IS NULL THEN 'no_header'
        WHEN len(list_intersect(names, allowed)) < len(names) THEN 'bad_header'
        WHEN file_id IN (SELECT file_id FROM data_lines WHERE len(fields) <> len(names)) THEN 'bad_line'
        WHEN file_id NOT IN (SELECT file_id FROM data_lines) THEN 'empty'
    END AS fault
FROM named_files LEFT JOIN file_headers USING (file_id)
