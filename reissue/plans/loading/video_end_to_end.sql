WITH added AS (
    SELECT report_name, payload, s3_run_ts FROM new_run_rows ANTI JOIN landed_rows USING (report_name, s3_run_ts)
    UNION ALL
    SELECT report_name, payload, s3_run_ts
    FROM landed_rows JOIN known_reports USING (report_name)
    ANTI JOIN video_rows ON table_name = target_table AND video_rows.s3_run_ts = landed_rows.s3_run_ts
),
grown_daily AS (SELECT * FROM raw_daily_video UNION ALL BY NAME SELECT * FROM as_daily_video(added)),
grown_device AS (SELECT * FROM raw_video_device UNION ALL BY NAME SELECT * FROM as_video_device(added))
SELECT model_name, video_id, count(*) AS staged_rows,
    count(*) FILTER (last_refreshed_utc = TIMESTAMPTZ '2025-09-05 12:00:00+00') AS rows_from_pull,
    whole_total(views) AS views, whole_total(minutes_watched) AS minutes_watched, max(activity_date) AS last_date
FROM (
    SELECT 'stg_daily_video' AS model_name, * FROM staged_daily_video(grown_daily)
    UNION ALL BY NAME
    SELECT 'stg_daily_video_devicetype' AS model_name, * FROM staged_video_device(grown_device)
)
GROUP BY model_name, video_id
