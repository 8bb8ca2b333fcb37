WITH daily AS (
    SELECT video_id, activity_date, coalesce(views, 0)::BIGINT AS daily_views, last_refreshed_utc AS run FROM video_days
),
device AS (
    SELECT video_id, activity_date, whole_total(views) AS device_views, list(DISTINCT last_refreshed_utc) AS runs
    FROM staged_video_device(raw_video_device)
    WHERE video_id IS NOT NULL AND activity_date IS NOT NULL
    GROUP BY ALL
)
SELECT video_id, activity_date,
    CASE WHEN device_views IS NULL THEN 'no_device_rows' WHEN daily_views IS NULL THEN 'no_daily_row' ELSE 'differs' END
        AS problem,
    daily_views, device_views, coalesce(len(runs) = 1 AND runs[1] = run, false) AS same_run
FROM daily FULL JOIN device USING (video_id, activity_date)
WHERE daily_views IS DISTINCT FROM device_views
