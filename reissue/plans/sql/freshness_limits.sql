-- The ages at which a source is a warning and an error.
SELECT * FROM (VALUES ('raw_daily_video', 3, 7), ('raw_video_device', 3, 7), ('raw_commissions', 7, 30))
    AS listed(table_name, warn_days, error_days)
