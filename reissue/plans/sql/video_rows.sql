-- The rows of both video histories in one shape.
SELECT 'raw_daily_video' AS table_name, video_id, day, NULL AS device_type, payload, s3_run_ts, wh_loaded_at,
    recency = max(recency) OVER (PARTITION BY video_id, day) AS is_current
FROM ranked_daily_video(raw_daily_video)
UNION ALL
SELECT 'raw_video_device', video_id, day, device_type,
    [day, device_type, engaged_views, estimated_minutes_watched, video_id, views], s3_run_ts, wh_loaded_at,
    row_number() OVER (
        PARTITION BY video_id, day, device_type
        ORDER BY s3_run_ts DESC NULLS FIRST, wh_loaded_at DESC, engaged_views DESC NULLS LAST,
            estimated_minutes_watched DESC NULLS LAST, views DESC NULLS LAST
    ) = 1
FROM raw_video_device
