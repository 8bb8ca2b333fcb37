-- Reply rows in payload order.
SELECT response_id, row_no, report_name,
    [CASE WHEN name = 'video_id' THEN video_id ELSE cells[list_position(names, name)] END FOR name IN allowed]
        AS payload
FROM reply_cells JOIN known_reports USING (report_name)
