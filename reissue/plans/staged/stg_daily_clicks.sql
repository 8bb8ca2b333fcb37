SELECT * FROM staged_daily_clicks(raw_daily_clicks)
