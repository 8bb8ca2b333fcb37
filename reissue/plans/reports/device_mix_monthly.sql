SELECT *, views / nullif(sum(views) OVER (PARTITION BY activity_month), 0) AS view_share
FROM (
    SELECT month_of(activity_date) AS activity_month,
        if(is_accepted_device(device_type), device_type, 'OTHER') AS device,
        count(DISTINCT video_id) AS videos, whole_total(views) AS views, whole_total(minutes_watched) AS minutes_watched
    FROM staged_video_device(raw_video_device) WHERE activity_date IS NOT NULL GROUP BY ALL
)
