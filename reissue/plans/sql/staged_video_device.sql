-- The newest device rows in which typing loses no value.
SELECT * EXCLUDE (texts) FROM (
    SELECT as_day(raw.day) AS activity_date, video_id, device_type, as_integer(raw.views) AS views,
        as_integer(raw.engaged_views) AS engaged_views, as_integer(raw.estimated_minutes_watched) AS minutes_watched,
        s3_run_ts AS last_refreshed_utc,
        list_count([raw.day, raw.views, raw.engaged_views, raw.estimated_minutes_watched]) AS texts
    FROM newest_video_device($1) AS raw
)
WHERE texts = list_count([year(activity_date), views, engaged_views, minutes_watched])
