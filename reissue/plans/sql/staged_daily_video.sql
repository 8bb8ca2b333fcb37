-- The staged model of a daily video history.
SELECT * FROM typed_daily_video(newest_daily_video($1))
