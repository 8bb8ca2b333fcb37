SELECT * EXCLUDE (payload, recency) FROM newest_daily_video(raw_daily_video)
