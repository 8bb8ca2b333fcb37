SELECT * FROM typed_daily_video(raw_daily_video)
