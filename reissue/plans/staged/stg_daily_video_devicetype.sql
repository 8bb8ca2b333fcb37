SELECT * FROM staged_video_device(raw_video_device)
