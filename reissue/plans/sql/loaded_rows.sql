-- The rows of all five histories in one shape.
SELECT table_name, strftime(s3_run_ts AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') AS batch, s3_run_ts AS version_time,
    wh_loaded_at, payload, is_current
FROM video_rows
UNION ALL
SELECT table_name, source_csv, midnight_of(refresh_date), wh_loaded_at, payload, is_current FROM referral_rows
