-- The data lines of sound files, bound by header.
SELECT file_id, report_name, file_name AS source_csv, refresh_date,
    [fields[list_position(names, name)] FOR name IN allowed] AS payload
FROM data_lines
WHERE file_id IN (SELECT file_id FROM judged_files WHERE fault IS NULL)
