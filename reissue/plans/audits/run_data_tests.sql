SELECT *, if(failing_rows = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'raw_daily_video', 'day', 'not_null', count(*) - count(day) FROM raw_daily_video
    UNION ALL SELECT 'raw_daily_video', 'video_id', 'not_null', count(*) - count(video_id) FROM raw_daily_video
    UNION ALL SELECT 'raw_video_device', 'day', 'not_null', count(*) - count(day) FROM raw_video_device
    UNION ALL SELECT 'raw_video_device', 'video_id', 'not_null', count(*) - count(video_id) FROM raw_video_device
    UNION ALL SELECT 'raw_video_device', 'device_type', 'not_null', count(*) - count(device_type) FROM raw_video_device
    UNION ALL
    SELECT 'raw_video_device', 'device_type', 'accepted_values', count(*)
    FROM raw_video_device WHERE NOT is_accepted_device(device_type)
    UNION ALL
    SELECT 'stg_daily_video', 'activity_date', 'not_null', count(*) - count(activity_date)
    FROM staged_daily_video(raw_daily_video)
    UNION ALL
    SELECT 'stg_daily_video_devicetype', 'activity_date', 'not_null', count(*) - count(activity_date)
    FROM staged_video_device(raw_video_device)
) AS tests(table_name, column_name, test_name, failing_rows)
