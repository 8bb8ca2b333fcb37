-- The newest row of each video, day and device.
SELECT * FROM $1
QUALIFY row_number() OVER (
    PARTITION BY video_id, day, device_type
    ORDER BY s3_run_ts DESC NULLS FIRST, wh_loaded_at DESC, engaged_views DESC NULLS LAST,
        estimated_minutes_watched DESC NULLS LAST, views DESC NULLS LAST
) = 1
