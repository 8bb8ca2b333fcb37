SELECT video_id,
    CASE WHEN video_id NOT IN (SELECT video_id FROM video_list WHERE video_id IS NOT NULL) THEN 'unlisted'
        ELSE ['never_loaded', 'one_report', 'covered'][count(DISTINCT table_name) + 1] END AS status,
    count(DISTINCT as_day(day)) FILTER (table_name = 'raw_daily_video') AS daily_days,
    count(DISTINCT as_day(day)) FILTER (table_name = 'raw_video_device') AS device_days,
    max(s3_run_ts) AS last_run
FROM (SELECT video_id FROM video_list UNION SELECT video_id FROM video_rows) LEFT JOIN video_rows USING (video_id)
WHERE video_id IS NOT NULL
GROUP BY video_id
