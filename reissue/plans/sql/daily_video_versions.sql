-- Each key's newest row within each run, beside that of the run before.
SELECT *, lag(payload) OVER earlier AS previous_payload, lag(views) OVER earlier AS previous_views
FROM (
    SELECT * FROM ranked_daily_video(raw_daily_video)
    WHERE s3_run_ts IS NOT NULL
    QUALIFY recency = max(recency) OVER (PARTITION BY video_id, day, s3_run_ts)
)
WINDOW earlier AS (PARTITION BY video_id, day ORDER BY s3_run_ts)
