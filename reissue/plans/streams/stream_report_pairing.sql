SELECT s3_run_ts, count(*) FILTER (len(sides) = 2) AS in_both,
    count(*) FILTER (sides = ['raw_daily_video']) AS only_daily,
    count(*) FILTER (sides = ['raw_video_device']) AS only_device
FROM (
    SELECT s3_run_ts, list(DISTINCT table_name) AS sides FROM video_rows
    WHERE s3_run_ts IS NOT NULL AND video_id IS NOT NULL AND day IS NOT NULL
    GROUP BY s3_run_ts, video_id, day
)
GROUP BY s3_run_ts
