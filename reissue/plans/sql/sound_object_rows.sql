-- The rows of sound objects, in payload order.
SELECT report_name, run_ts, s3_run_ts, [cells[list_position(column_names, name)] FOR name IN allowed] AS payload
FROM lake_rows JOIN judged_objects USING (object_id)
WHERE fault IS NULL AND s3_run_ts IS NOT NULL
