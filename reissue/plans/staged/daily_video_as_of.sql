WITH visible AS (SELECT * FROM raw_daily_video WHERE wh_loaded_at <= TIMESTAMPTZ '2025-08-19 00:00:00+00')
SELECT * FROM staged_daily_video(visible)
