SELECT device_type, count(*) AS row_count, min(s3_run_ts) AS first_run, max(s3_run_ts) AS last_run
FROM raw_video_device WHERE NOT is_accepted_device(device_type) GROUP BY device_type
