SELECT * FROM as_daily_video(new_run_rows)
