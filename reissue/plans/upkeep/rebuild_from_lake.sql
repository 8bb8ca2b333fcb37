WITH rebuilt AS (SELECT * FROM as_video_device(sound_run_rows))
SELECT * FROM staged_video_device(rebuilt)
