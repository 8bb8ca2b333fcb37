SELECT table_name, s3_run_ts, video_id, day, device_type, count(*) AS copies,
    count(DISTINCT payload) AS distinct_payloads, count(DISTINCT wh_loaded_at) AS loads
FROM video_rows GROUP BY ALL HAVING copies > 1
