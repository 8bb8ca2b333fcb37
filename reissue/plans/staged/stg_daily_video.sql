SELECT * FROM staged_daily_video(raw_daily_video)
