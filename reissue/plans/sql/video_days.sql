-- The staged rows that have a video and a day.
SELECT * FROM staged_daily_video(raw_daily_video) WHERE video_id IS NOT NULL AND activity_date IS NOT NULL
