-- Every line with its position in its file.
SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS line_position FROM drop_lines
