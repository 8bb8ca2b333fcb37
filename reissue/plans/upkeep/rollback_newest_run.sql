WITH remaining AS (
    SELECT * FROM raw_daily_video WHERE s3_run_ts IS DISTINCT FROM (SELECT max(s3_run_ts) FROM raw_daily_video)
)
SELECT was.video_id, was.day, if(now.recency IS NULL, 'removed', 'reverted') AS effect,
    was.views AS views_before, now.views AS views_after, now.s3_run_ts AS restored_run_ts
FROM newest_daily_video(raw_daily_video) AS was
LEFT JOIN newest_daily_video(remaining) AS now
    ON was.video_id IS NOT DISTINCT FROM now.video_id AND was.day IS NOT DISTINCT FROM now.day
WHERE was.s3_run_ts = (SELECT max(s3_run_ts) FROM raw_daily_video)
