SELECT file_name, arrived_at, reject_reason,
    (SELECT count(*) FROM drop_lines WHERE drop_lines.file_id = parsed_files.file_id) AS line_count
FROM parsed_files WHERE reject_reason IS NOT NULL
