-- Each video day's newest row.
SELECT * FROM ranked_daily_video($1) QUALIFY recency = max(recency) OVER (PARTITION BY video_id, day)
