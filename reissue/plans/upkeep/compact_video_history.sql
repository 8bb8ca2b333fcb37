SELECT s3_run_ts, count(*) AS rows_before, count(*) FILTER (NOT is_archived) AS rows_kept,
    count(*) FILTER (is_archived) AS rows_archived,
    count(DISTINCT (video_id, day, device_type)) FILTER (NOT is_archived) AS keys_kept
FROM (
    SELECT *, rank() OVER (PARTITION BY video_id, day, device_type ORDER BY s3_run_ts DESC NULLS FIRST) > 1
        AND s3_run_ts < TIMESTAMPTZ '2025-08-20 00:00:00+00' AS is_archived
    FROM raw_video_device
)
GROUP BY s3_run_ts
