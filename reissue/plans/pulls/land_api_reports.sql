SELECT report_name, '20250905120000' AS run_ts, video_id, day, device_type, views, engaged_views,
    estimated_minutes_watched, estimated_revenue, comments, likes, dislikes, shares,
    subscribers_gained, subscribers_lost
FROM (
    SELECT 'report-timebased' AS report_name, * FROM as_daily_video(landed_rows)
    UNION ALL BY NAME
    SELECT 'report-devicetype' AS report_name, * FROM as_video_device(landed_rows)
)
