SELECT activity_date, device_type, count(*) AS staged_rows,
    whole_total(views) AS views, whole_total(minutes_watched) AS minutes_watched
FROM staged_video_device(raw_video_device) GROUP BY activity_date, device_type
