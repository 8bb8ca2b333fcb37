SELECT s3_run_ts, count(*) AS row_count, count(*) - count(day) AS null_day, count(*) - count(video_id) AS null_video_id,
    count(*) - count(device_type) AS null_device_type,
    count(*) FILTER (NOT is_accepted_device(device_type)) AS unaccepted_device,
    count(*) - count(day || video_id) FILTER (is_accepted_device(device_type)) AS failing_rows,
    if(failing_rows = 0, 'pass', 'fail') AS status
FROM raw_video_device GROUP BY s3_run_ts
