-- Payload lists under the columns of the device history.
SELECT payload[1] AS day, payload[2] AS device_type, payload[3] AS engaged_views,
    payload[4] AS estimated_minutes_watched, payload[5] AS video_id, payload[6] AS views,
    s3_run_ts, TIMESTAMPTZ '2025-09-05 12:00:00+00' AS wh_loaded_at
FROM $1 WHERE report_name = 'report-devicetype'
