-- Each file's column names.
SELECT file_id, fields_of(header) AS names
FROM (SELECT file_id, regexp_replace(line_text, '^\x{FEFF}', '') AS header FROM placed_lines WHERE line_position = 1)
